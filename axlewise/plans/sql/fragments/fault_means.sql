avg(speed) FILTER (engine_status = 'NOT OK') AS avg_speed,
avg(fuel_level) FILTER (engine_status = 'NOT OK') AS avg_fuel_level,
avg(front_left) FILTER (engine_status = 'NOT OK') AS avg_front_left,
avg(front_right) FILTER (engine_status = 'NOT OK') AS avg_front_right,
avg(rear_left) FILTER (engine_status = 'NOT OK') AS avg_rear_left,
avg(rear_right) FILTER (engine_status = 'NOT OK') AS avg_rear_right
