SELECT ${overall_tire_means} FROM car_telemetry
