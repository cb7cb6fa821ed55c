SELECT * FROM car_telemetry WHERE ${speeding}
