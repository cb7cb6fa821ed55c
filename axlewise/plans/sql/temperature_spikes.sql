SELECT id, vehicle_id, timestamp, engine_temperature, count(*) OVER w AS baseline_readings,
  avg(engine_temperature) OVER w AS baseline_mean, stddev_samp(engine_temperature) OVER w AS baseline_deviation
FROM ${attributed}
WHERE engine_temperature IS NOT NULL
WINDOW w AS (PARTITION BY vehicle_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_readings >= 10 AND engine_temperature > baseline_mean + 3 * baseline_deviation
