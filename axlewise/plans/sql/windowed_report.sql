SELECT ${window}, count(*) AS readings, ${fleet_measures} FROM car_telemetry WHERE timestamp IS NOT NULL GROUP BY ALL
