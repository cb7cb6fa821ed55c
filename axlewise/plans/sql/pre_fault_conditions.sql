SELECT onset.id, onset.vehicle_id, onset.timestamp, count(earlier.id) AS readings,
  count(*) FILTER (${speeding}) AS speeding_readings, avg(speed) AS avg_speed, ${engine_means}
FROM (SELECT id, vehicle_id, timestamp FROM ${onsets}) AS onset
LEFT JOIN ${attributed} AS earlier
  ON earlier.vehicle_id = onset.vehicle_id
  AND epoch_us(earlier.timestamp) >= epoch_us(onset.timestamp) - 300000000 AND earlier.timestamp < onset.timestamp
GROUP BY ALL
