WITH cells AS (
  SELECT *, count(*) OVER (PARTITION BY vehicle_id) AS size
  FROM (SELECT DISTINCT vehicle_id, ${cell} FROM car_telemetry WHERE vehicle_id IS NOT NULL AND ${valid_position})),
pairs AS (
  SELECT own.vehicle_id, other.vehicle_id AS other_vehicle_id, count(*) AS shared_cells,
    count(*) / (own.size + other.size - count(*)) AS similarity
  FROM cells AS own JOIN cells AS other USING (cell_lat, cell_lon)
  WHERE own.vehicle_id <> other.vehicle_id
  GROUP BY own.vehicle_id, other.vehicle_id, own.size, other.size)
SELECT vehicle_id,
  (row_number() OVER (PARTITION BY vehicle_id ORDER BY similarity DESC, other_vehicle_id))::INT AS place,
  other_vehicle_id, shared_cells, similarity
FROM pairs
QUALIFY place <= 3
