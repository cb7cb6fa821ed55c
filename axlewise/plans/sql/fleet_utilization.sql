WITH steps AS (
  SELECT second, lag(second) OVER (PARTITION BY vehicle_id ORDER BY second) AS earlier
  FROM (SELECT DISTINCT vehicle_id, floor(epoch(timestamp))::BIGINT AS second FROM ${attributed})),
traffic AS (
  SELECT second, count(*) AS vehicles
  FROM (SELECT unnest(range(if(second - earlier <= 300, earlier + 1, second), second + 1)) AS second FROM steps)
  GROUP BY second)
SELECT to_timestamp(floor(second / 3600) * 3600) AS hour_start, sum(vehicles)::BIGINT AS vehicle_seconds,
  max(vehicles) AS peak_vehicles, to_timestamp(first(second ORDER BY vehicles DESC, second)) AS peak_at
FROM traffic
GROUP BY hour_start
