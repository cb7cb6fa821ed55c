SELECT to_timestamp(start) AS window_start, to_timestamp(start + 60) AS window_end, count(*) AS readings,
  avg(engine_temperature) AS avg_engine_temperature, max(engine_temperature) AS max_engine_temperature,
  avg(battery_voltage) AS avg_battery_voltage, min(battery_voltage) AS min_battery_voltage
FROM (SELECT *, floor(epoch(timestamp) / 10) * 10 - unnest(range(0, 60, 10)) AS start
      FROM ${events} WHERE topic = 'aggregation_engine')
GROUP BY start
