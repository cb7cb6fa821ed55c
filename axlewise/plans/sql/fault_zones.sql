WITH RECURSIVE hot AS (
  SELECT * FROM (SELECT ${cell}, ${activity} FROM car_telemetry WHERE ${valid_position} GROUP BY ALL)
  WHERE fault_readings >= 3 AND fault_readings * 4 >= readings),
touching AS (
  SELECT * FROM (SELECT *, cell_lon + unnest([-1, 0, 1]) AS near_lon
                 FROM (SELECT *, cell_lat + unnest([-1, 0, 1]) AS near_lat FROM hot))),
reached(cell_lat, cell_lon, fault_readings, member_lat, member_lon, member_faults) AS (
  SELECT cell_lat, cell_lon, fault_readings, cell_lat, cell_lon, fault_readings FROM hot
  UNION
  SELECT reached.cell_lat, reached.cell_lon, reached.fault_readings, touching.cell_lat, touching.cell_lon,
    touching.fault_readings
  FROM reached JOIN touching ON near_lat = member_lat AND near_lon = member_lon)
SELECT cell_lat, cell_lon, fault_readings, min(member_lat) AS zone_lat, min([member_lat, member_lon])[2] AS zone_lon,
  count(*) AS zone_cells, CAST(sum(member_faults) AS BIGINT) AS zone_fault_readings
FROM reached
GROUP BY cell_lat, cell_lon, fault_readings
