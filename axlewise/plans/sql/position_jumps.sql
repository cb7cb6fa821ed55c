WITH fixes AS (
  SELECT *, radians(TRY_CAST(latitude AS DOUBLE)) AS north, radians(TRY_CAST(longitude AS DOUBLE)) AS east
  FROM ${attributed}
  WHERE ${valid_position})
SELECT id, vehicle_id, timestamp, lag(id) OVER w AS previous_id, epoch(timestamp - lag(timestamp) OVER w) AS seconds,
  2 * 6371 * asin(sqrt(least(1, sin((north - lag(north) OVER w) / 2) ** 2
    + cos(north) * cos(lag(north) OVER w) * sin((east - lag(east) OVER w) / 2) ** 2))) AS distance_km
FROM fixes
WINDOW w AS ${timeline}
QUALIFY distance_km > 1 + 300 * seconds / 3600
