WITH kept AS (SELECT * FROM ${events} WHERE topic = 'aggregation_car')
SELECT * FROM (SELECT ${window}, ${engine_means}, ${tire_means} FROM kept GROUP BY ALL)
WHERE ${closed}
