WITH readings AS (SELECT *, ${window} FROM ${stamped}),
faults AS (SELECT * FROM readings WHERE engine_status = 'NOT OK')
SELECT 'general' AS job, window_start, 'speed_fuel_count' AS measure, CAST(count(*) AS DOUBLE) AS value
FROM readings WHERE ${speeding} GROUP BY window_start
UNION ALL
SELECT 'diagnostics', window_start, 'avg_speed', avg(speed)
FROM faults WHERE window_end + INTERVAL 5 SECOND <= (SELECT max(timestamp) FROM faults) GROUP BY window_start
UNION ALL
SELECT 'car', window_start, 'avg_engine_temperature', avg(engine_temperature)
FROM readings WHERE window_end + INTERVAL 5 SECOND <= (SELECT max(timestamp) FROM readings) GROUP BY window_start
UNION ALL SELECT 'table', NULL, 'speed_fuel_count', count(*) FROM readings WHERE ${speeding}
UNION ALL SELECT 'table', NULL, 'avg_speed', avg(speed) FROM faults
UNION ALL SELECT 'table', NULL, 'avg_engine_temperature', avg(engine_temperature) FROM readings
