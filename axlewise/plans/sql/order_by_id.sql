SELECT row_number() OVER (ORDER BY id) AS row_no, * FROM car_telemetry ORDER BY id
