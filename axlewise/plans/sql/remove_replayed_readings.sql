SELECT min(id) AS id, ${fields}, count(*) AS copies FROM car_telemetry GROUP BY ALL
