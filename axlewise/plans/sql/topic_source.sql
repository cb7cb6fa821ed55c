WITH held AS (SELECT * FROM topic_messages WHERE topic = 'diagnostics')
SELECT partition_no, offset_no, arrived_at, payload
FROM (SELECT *, max(arrived_at) OVER () - INTERVAL 1 HOUR AS moment FROM held)
QUALIFY max(arrived_at) OVER (PARTITION BY partition_no ORDER BY offset_no) >= moment
