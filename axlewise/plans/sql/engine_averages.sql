SELECT ${engine_means} FROM car_telemetry
