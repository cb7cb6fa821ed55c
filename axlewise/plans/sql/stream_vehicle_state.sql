SELECT ${fields}, origin
FROM (SELECT *, 'table' AS origin FROM ${attributed} UNION ALL BY NAME SELECT *, 'topic' AS origin
  FROM ${vehicle_events})
QUALIFY row_number() OVER (
  PARTITION BY vehicle_id ORDER BY timestamp DESC, origin DESC, id DESC, partition_no DESC, offset_no DESC) = 1
