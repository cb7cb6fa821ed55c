(SELECT * FROM ${events} WHERE topic = 'database' AND vehicle_id IS NOT NULL)
