(SELECT * FROM (
   SELECT id, timestamp, engine_status,
     unnest(['speed', 'fuel_level', 'engine_temperature', 'battery_voltage',
             'front_left', 'front_right', 'rear_left', 'rear_right']) AS sensor,
     unnest([speed::DOUBLE, fuel_level, engine_temperature, battery_voltage,
             front_left, front_right, rear_left, rear_right]) AS value
   FROM car_telemetry)
 WHERE value IS NOT NULL)
