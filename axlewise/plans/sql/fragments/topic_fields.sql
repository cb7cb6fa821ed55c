(SELECT * FROM (VALUES
  ('database', ['vehicle_id', 'timestamp', 'latitude', 'longitude', 'speed', 'fuel_level', 'engine_temperature',
                'odometer', 'engine_status', 'battery_voltage', 'front_left', 'front_right', 'rear_left',
                'rear_right', 'owner_name', 'driving_license_number']),
  ('aggregation_car', ['timestamp', 'engine_temperature', 'battery_voltage',
                       'front_left', 'front_right', 'rear_left', 'rear_right']),
  ('aggregation_general', ['timestamp', 'speed', 'fuel_level', 'odometer']),
  ('diagnostics', ['timestamp', 'speed', 'fuel_level', 'engine_status',
                   'front_left', 'front_right', 'rear_left', 'rear_right']),
  ('aggregation_engine', ['timestamp', 'engine_temperature', 'battery_voltage'])) AS declared(topic, fields))
