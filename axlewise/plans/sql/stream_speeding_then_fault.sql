WITH kept AS (SELECT * FROM ${vehicle_events})
SELECT fault.partition_no, fault.offset_no, fault.vehicle_id, fault.timestamp, count(*) AS speeding_readings,
  max(forerunner.speed) AS max_speed, max(forerunner.timestamp) AS last_speeding_at
FROM (SELECT * FROM kept WHERE engine_status = 'NOT OK') AS fault
JOIN (SELECT * FROM kept WHERE ${speeding}) AS forerunner
  ON fault.vehicle_id = forerunner.vehicle_id AND epoch(fault.timestamp) - epoch(forerunner.timestamp) BETWEEN 1 AND 60
GROUP BY ALL
