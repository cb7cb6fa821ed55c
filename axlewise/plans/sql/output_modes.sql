WITH kept AS (SELECT * FROM ${events} WHERE topic = 'aggregation_general' AND ${speeding}),
counts AS (SELECT ${window}, count(*) AS count FROM kept GROUP BY ALL)
SELECT 'append' AS mode, * FROM counts WHERE ${closed}
UNION ALL
SELECT 'complete', * FROM counts
