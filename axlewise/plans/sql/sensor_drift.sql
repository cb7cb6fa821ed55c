WITH counts AS (
  SELECT sensor, CAST(timestamp AS DATE) AS event_date, value, count(*) AS n
  FROM ${sensor_values} WHERE timestamp IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT sensor, event_date,
    sum(coalesce(n, 0)) OVER (PARTITION BY sensor, event_date ORDER BY value) AS own_upto,
    sum(coalesce(n, 0)) OVER (PARTITION BY sensor ORDER BY value) - own_upto AS others_upto,
    CAST(sum(n) OVER (PARTITION BY sensor, event_date) AS BIGINT) AS readings,
    CAST(sum(n) OVER (PARTITION BY sensor) AS BIGINT) - readings AS other_readings
  FROM (SELECT DISTINCT sensor, event_date FROM counts)
  JOIN (SELECT DISTINCT sensor, value FROM counts) USING (sensor)
  LEFT JOIN counts USING (sensor, event_date, value))
SELECT sensor, event_date, readings, other_readings,
  max(abs(own_upto / readings - others_upto / nullif(other_readings, 0))) AS distance
FROM grid
GROUP BY ALL
