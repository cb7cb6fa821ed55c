WITH kept AS (SELECT * FROM ${vehicle_events}),
silences AS (SELECT *, epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY vehicle_id
  ORDER BY timestamp)) AS silence FROM kept),
trips AS (SELECT *, count(*) FILTER (silence > 300) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS trip
  FROM silences)
SELECT vehicle_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, ${activity}, max(speed) AS max_speed
FROM trips
GROUP BY vehicle_id, trip
HAVING ended_at + INTERVAL 305 SECOND <= (SELECT max(timestamp) FROM kept)
