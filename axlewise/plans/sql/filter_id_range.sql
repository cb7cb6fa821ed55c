SELECT * FROM car_telemetry QUALIFY id >= min(id) OVER () + 300 AND id < min(id) OVER () + count(*) OVER ()
