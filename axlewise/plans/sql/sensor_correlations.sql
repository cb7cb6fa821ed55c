WITH observed AS (
  SELECT id, sensor AS variable, value FROM ${sensor_values}
  UNION ALL
  SELECT id, 'fault', if(engine_status = 'NOT OK', 1, 0) FROM car_telemetry WHERE ${known_status}),
variables AS (
  SELECT unnest(['speed', 'fuel_level', 'engine_temperature', 'battery_voltage',
                 'front_left', 'front_right', 'rear_left', 'rear_right', 'fault']) AS variable),
measured AS (
  SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS readings,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
  FROM observed AS a JOIN observed AS b ON a.id = b.id AND a.variable < b.variable
  GROUP BY ALL)
SELECT variable_a, variable_b, coalesce(readings, 0) AS readings, correlation
FROM (SELECT a.variable AS variable_a, b.variable AS variable_b FROM variables AS a
  JOIN variables AS b ON a.variable < b.variable)
LEFT JOIN measured USING (variable_a, variable_b)
