SELECT partition_no, offset_no, vehicle_id, timestamp, if(engine_status = 'OK', 'cleared', 'raised') AS alert
FROM ${vehicle_events}
WHERE ${known_status}
QUALIFY string_agg(if(engine_status = 'OK', '-', 'F'), '') OVER (
  PARTITION BY vehicle_id ORDER BY arrived_at, partition_no, offset_no ROWS 3 PRECEDING) IN ('FFF', '-FFF', 'FFF-')
