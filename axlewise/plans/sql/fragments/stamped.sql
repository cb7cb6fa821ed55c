(SELECT *, date_trunc('second', captured_at) AS timestamp FROM sensor_readings)
