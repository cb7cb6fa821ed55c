WITH silences AS (SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER ${timeline}) AS silence
  FROM ${attributed}),
trips AS (SELECT *, count(*) FILTER (silence > 300e6) OVER ${timeline} AS trip FROM silences),
fixes AS (
  SELECT *, radians(TRY_CAST(latitude AS DOUBLE)) AS north, radians(TRY_CAST(longitude AS DOUBLE)) AS east
  FROM trips WHERE ${valid_position}),
legs AS (
  SELECT id, sin((north - lag(north) OVER w) / 2) ** 2
    + cos(north) * cos(lag(north) OVER w) * sin((east - lag(east) OVER w) / 2) ** 2 AS haversine
  FROM fixes
  WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY timestamp, id))
SELECT vehicle_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, ${activity}, avg(speed) AS avg_speed,
  sum(2 * 6371 * asin(sqrt(least(coalesce(haversine, 0), 1)))) AS distance_km
FROM trips LEFT JOIN legs USING (id)
GROUP BY vehicle_id, trip
