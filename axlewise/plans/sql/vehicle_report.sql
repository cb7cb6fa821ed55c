SELECT vehicle_id, count(*) AS readings, count(*) FILTER (engine_status = 'NOT OK') AS fault_readings,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen, ${fleet_measures}
FROM car_telemetry
GROUP BY ALL
