vehicle_id, timestamp, latitude, longitude, speed, fuel_level, engine_temperature, odometer, engine_status,
battery_voltage, front_left, front_right, rear_left, rear_right, owner_name, driving_license_number
