WITH kept AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start
  FROM ${events} WHERE topic = 'database')
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, ${engine_means}, ${tire_means}
FROM kept
WHERE window_start + INTERVAL 21 MINUTE <= (SELECT max(timestamp) FROM kept)
GROUP BY ALL
