WITH kept AS (SELECT * FROM ${events} WHERE topic = 'database')
SELECT * FROM (SELECT ${window}, count(*) AS readings FROM kept GROUP BY ALL)
WHERE ${closed}
