SELECT topic, delay_seconds, count(*) AS messages, count(*) FILTER (overdue >= delay_seconds) AS late_messages,
  late_messages / messages AS late_share
FROM (
  SELECT topic, overdue, unnest([0, 5, 60, 660]) AS delay_seconds
  FROM (
    SELECT topic, epoch(max(timestamp) OVER earlier) - (floor(epoch(timestamp) / 10) * 10 + 10) AS overdue
    FROM ${events}
    WINDOW earlier AS (PARTITION BY topic ORDER BY epoch_us(arrived_at)
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
GROUP BY topic, delay_seconds
