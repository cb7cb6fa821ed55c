(PARTITION BY vehicle_id ORDER BY timestamp, id)
