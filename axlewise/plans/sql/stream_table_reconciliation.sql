WITH counts AS (
  SELECT ${window},
    count(topic) AS stream_readings, count(topic) FILTER (${speeding}) AS stream_speeding,
    count(id) AS table_readings, count(id) FILTER (${speeding}) AS table_speeding
  FROM (SELECT * FROM ${events} WHERE topic = 'aggregation_general' UNION ALL BY NAME SELECT * FROM car_telemetry)
  GROUP BY ALL)
SELECT * EXCLUDE (window_end), stream_readings = table_readings AND stream_speeding = table_speeding AS agrees
FROM counts
WHERE stream_readings > 0
