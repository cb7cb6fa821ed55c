WITH marked AS (
  SELECT *, coalesce(lag(${speeding}) OVER w AND epoch(timestamp - lag(timestamp) OVER w) <= 300, false) AS continues
  FROM ${attributed}
  WHERE ${speeding} IS NOT NULL
  WINDOW w AS ${timeline})
SELECT first(id ORDER BY timestamp, id) AS first_id, vehicle_id, min(timestamp) AS started_at,
  max(timestamp) AS ended_at, count(*) AS readings, max(speed) AS max_speed
FROM (SELECT *, count(*) FILTER (NOT continues) OVER ${timeline} AS episode FROM marked WHERE ${speeding})
GROUP BY vehicle_id, episode
