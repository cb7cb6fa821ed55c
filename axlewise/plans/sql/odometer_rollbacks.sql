SELECT id, vehicle_id, timestamp, odometer, lag(id) OVER w AS previous_id, lag(odometer) OVER w AS previous_odometer,
  CAST(previous_odometer AS BIGINT) - odometer AS fall, lead(odometer) OVER w >= previous_odometer AS recovered
FROM ${attributed}
WHERE odometer IS NOT NULL
WINDOW w AS ${timeline}
QUALIFY fall > 0
