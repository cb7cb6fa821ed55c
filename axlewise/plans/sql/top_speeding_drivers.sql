SELECT event_date,
  CAST(row_number() OVER (PARTITION BY event_date ORDER BY speeding_readings DESC,
    driving_license_number) AS INTEGER) AS place,
  driving_license_number, speeding_readings, max_speed, vehicles
FROM (
  SELECT CAST(timestamp AS DATE) AS event_date, driving_license_number, count(*) AS speeding_readings,
    max(speed) AS max_speed, count(DISTINCT vehicle_id) AS vehicles
  FROM car_telemetry
  WHERE ${speeding} AND timestamp IS NOT NULL AND driving_license_number IS NOT NULL
  GROUP BY ALL)
QUALIFY place <= 10
