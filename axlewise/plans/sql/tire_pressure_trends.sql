SELECT vehicle_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, tire, count(*) AS readings,
  avg(pressure) AS avg_pressure,
  if(min(timestamp) < max(timestamp),
    regr_slope(pressure, epoch(timestamp - date_trunc('week', timestamp))) * 86400, NULL) AS slope_per_day
FROM (
  SELECT vehicle_id, timestamp, unnest(['front_left', 'front_right', 'rear_left', 'rear_right']) AS tire,
    unnest([front_left, front_right, rear_left, rear_right]) AS pressure
  FROM ${attributed})
WHERE pressure BETWEEN 25 AND 35
GROUP BY ALL
