SELECT ${cell}, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
  count(*) FILTER (${speeding}) AS speeding_readings, count(*) FILTER (engine_status = 'NOT OK') AS fault_readings,
  avg(speed) AS avg_speed
FROM car_telemetry
WHERE ${valid_position}
GROUP BY ALL
