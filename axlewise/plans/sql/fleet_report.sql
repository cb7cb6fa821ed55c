SELECT ${fleet_measures} FROM car_telemetry
