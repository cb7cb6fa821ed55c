SELECT ${fault_means} FROM car_telemetry
