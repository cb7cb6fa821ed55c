WITH placed AS (
  SELECT id, vehicle_id, radians(TRY_CAST(latitude AS DOUBLE)) AS north, radians(TRY_CAST(longitude AS DOUBLE)) AS east
  FROM ${onsets}
  WHERE ${valid_position})
SELECT id, vehicle_id, count(*) AS neighbors, count(DISTINCT other_vehicle) AS other_vehicles, min(meters) AS nearest_m
FROM (
  SELECT a.id, a.vehicle_id, b.vehicle_id AS other_vehicle, 2 * 6371000 * asin(sqrt(least(1,
    sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) AS meters
  FROM placed AS a JOIN placed AS b ON b.north BETWEEN a.north - 0.0001 AND a.north + 0.0001)
WHERE meters <= 500 AND other_vehicle <> vehicle_id
GROUP BY ALL
