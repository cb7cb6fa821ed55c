if(list_contains(fields, 'vehicle_id'), vehicle_id, NULL) AS vehicle_id,
if(list_contains(fields, 'timestamp'), timestamp, NULL) AS timestamp,
if(list_contains(fields, 'latitude'), latitude, NULL) AS latitude,
if(list_contains(fields, 'longitude'), longitude, NULL) AS longitude,
if(list_contains(fields, 'speed'), speed, NULL) AS speed,
if(list_contains(fields, 'fuel_level'), fuel_level, NULL) AS fuel_level,
if(list_contains(fields, 'engine_temperature'), engine_temperature, NULL) AS engine_temperature,
if(list_contains(fields, 'odometer'), odometer, NULL) AS odometer,
if(list_contains(fields, 'engine_status'), engine_status, NULL) AS engine_status,
if(list_contains(fields, 'battery_voltage'), battery_voltage, NULL) AS battery_voltage,
if(list_contains(fields, 'front_left'), front_left, NULL) AS front_left,
if(list_contains(fields, 'front_right'), front_right, NULL) AS front_right,
if(list_contains(fields, 'rear_left'), rear_left, NULL) AS rear_left,
if(list_contains(fields, 'rear_right'), rear_right, NULL) AS rear_right,
if(list_contains(fields, 'owner_name'), owner_name, NULL) AS owner_name,
if(list_contains(fields, 'driving_license_number'), driving_license_number, NULL) AS driving_license_number
