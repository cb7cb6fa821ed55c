SELECT * FROM car_telemetry WHERE engine_status = 'NOT OK'
