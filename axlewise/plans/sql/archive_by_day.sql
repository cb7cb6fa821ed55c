SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
  min(id) AS min_id, max(id) AS max_id
FROM car_telemetry
GROUP BY ALL
