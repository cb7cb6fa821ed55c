WITH kept AS (SELECT *, ${cell} FROM ${attributed} WHERE ${valid_position})
SELECT CAST(floor(cells[1][1] / 10) AS INTEGER) AS from_lat, CAST(floor(cells[1][2] / 10) AS INTEGER) AS from_lon,
  CAST(floor(cells[-1][1] / 10) AS INTEGER) AS to_lat, CAST(floor(cells[-1][2] / 10) AS INTEGER) AS to_lon,
  count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles, avg(minutes) AS avg_minutes
FROM (
  SELECT vehicle_id, list([cell_lat, cell_lon] ORDER BY timestamp, id) AS cells,
    epoch(max(timestamp) - min(timestamp)) / 60 AS minutes
  FROM ${trips}
  GROUP BY vehicle_id, trip)
WHERE minutes > 0
GROUP BY ALL
