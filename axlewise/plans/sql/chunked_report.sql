SELECT (id - (id % 300 + 300) % 300) // 300 AS batch_index, ${fleet_measures} FROM car_telemetry GROUP BY ALL
