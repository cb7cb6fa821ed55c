WITH kept AS (SELECT * FROM ${events} WHERE topic = 'aggregation_engine')
SELECT * FROM (SELECT ${window}, ${engine_means} FROM kept GROUP BY ALL)
WHERE ${closed}
