SELECT driving_license_number, CAST(minute AS DATE) AS event_date, min(minute) AS first_minute,
  max(minute) AS last_minute, count(*) AS driving_minutes, count(*) FILTER (is_double) AS double_minutes
FROM (
  SELECT driving_license_number, date_trunc('minute', timestamp) AS minute,
    min(vehicle_id) <> max(vehicle_id) AS is_double
  FROM ${attributed}
  WHERE driving_license_number <> ''
  GROUP BY ALL)
GROUP BY ALL
