WITH kept AS ${attributed}
SELECT vehicle_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings, sensor
FROM ${trips} UNPIVOT INCLUDE NULLS (value FOR sensor IN (
  speed, fuel_level, engine_temperature, battery_voltage, front_left, front_right, rear_left, rear_right))
GROUP BY vehicle_id, trip, sensor
HAVING count(value) = 0 AND count(*) >= 5
