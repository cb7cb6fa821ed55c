SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS readings, ${fleet_measures} FROM car_telemetry GROUP BY ALL
