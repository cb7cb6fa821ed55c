WITH sides AS (
  SELECT * EXCLUDE (topic), topic = 'database' AS is_full,
    unnest(if(topic = 'database', ['aggregation_car', 'aggregation_general', 'diagnostics'], [topic])) AS topic
  FROM ${events}
  WHERE topic IN ('database', 'aggregation_car', 'aggregation_general', 'diagnostics')),
reduced AS (SELECT topic, is_full, ${carried_fields} FROM sides JOIN ${topic_fields} USING (topic)),
expected AS (SELECT * EXCLUDE (is_full) FROM reduced WHERE is_full),
received AS (SELECT * EXCLUDE (is_full) FROM reduced WHERE NOT is_full)
SELECT topic, date_trunc('minute', timestamp) AS minute_start,
  count(*) FILTER (kind = 'expected') AS expected, count(*) FILTER (kind = 'received') AS received,
  count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'surplus') AS surplus
FROM (
  SELECT 'expected' AS kind, * FROM expected
  UNION ALL SELECT 'received', * FROM received
  UNION ALL SELECT 'missing', * FROM (FROM expected EXCEPT ALL FROM received)
  UNION ALL SELECT 'surplus', * FROM (FROM received EXCEPT ALL FROM expected))
GROUP BY ALL
