count(*) AS readings,
count(*) FILTER (${speeding}) AS speeding_readings,
count(*) FILTER (engine_status = 'NOT OK') AS fault_readings
