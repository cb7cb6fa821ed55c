(SELECT * FROM car_telemetry WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL)
