SELECT topic, (SELECT count(*) FROM sensor_readings) AS messages
FROM ${topic_fields}
WHERE EXISTS (SELECT 1 FROM sensor_readings)
