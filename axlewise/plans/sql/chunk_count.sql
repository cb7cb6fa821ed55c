SELECT count(*) AS row_count, CAST(ceil(count(*) / 300) AS BIGINT) AS total_batches FROM car_telemetry
