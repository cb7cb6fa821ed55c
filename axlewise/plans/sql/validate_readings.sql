SELECT id, array_to_string(failed, ',') AS failed_fields, CAST(len(failed) AS INTEGER) AS failures
FROM (
  SELECT id, list_sort(list_distinct([
    if(regexp_full_match(vehicle_id, '[0-9]{4,}'), NULL, 'vehicle_id'),
    if(timestamp IS NOT NULL, NULL, 'timestamp'),
    if(regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(latitude AS DECIMAL(38, 30))) <= 90, NULL,
      'latitude'),
    if(regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
      AND abs(TRY_CAST(longitude AS DECIMAL(38, 30))) <= 180, NULL, 'longitude'),
    if(speed BETWEEN 10 AND 140, NULL, 'speed'),
    if(fuel_level BETWEEN 5 AND 45, NULL, 'fuel_level'),
    if(engine_temperature BETWEEN 40 AND 105, NULL, 'engine_temperature'),
    if(odometer BETWEEN 0 AND 99999, NULL, 'odometer'),
    if(${known_status}, NULL, 'engine_status'),
    if(battery_voltage BETWEEN 6 AND 14.4, NULL, 'battery_voltage'),
    if(front_left BETWEEN 25 AND 35, NULL, 'front_left'),
    if(front_right BETWEEN 25 AND 35, NULL, 'front_right'),
    if(rear_left BETWEEN 25 AND 35, NULL, 'rear_left'),
    if(rear_right BETWEEN 25 AND 35, NULL, 'rear_right'),
    if(owner_name <> '', NULL, 'owner_name'),
    if(regexp_full_match(driving_license_number, '[0-9]{8}'), NULL, 'driving_license_number')])) AS failed
  FROM car_telemetry)
WHERE len(failed) > 0
