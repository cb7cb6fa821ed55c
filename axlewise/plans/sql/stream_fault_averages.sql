WITH kept AS (SELECT * FROM ${events} WHERE topic = 'diagnostics' AND engine_status = 'NOT OK')
SELECT * FROM (SELECT ${window}, ${fault_means} FROM kept GROUP BY ALL)
WHERE ${closed}
