SELECT count(*) AS speed_fuel_count FROM car_telemetry WHERE ${speeding}
