SELECT vehicle_id, to_timestamp(minute) AS minute_at,
  CAST(floor(minute - epoch(max(timestamp))) AS INTEGER) AS age_seconds,
  any_value(speed ORDER BY timestamp DESC, id DESC) AS speed,
  any_value(fuel_level ORDER BY timestamp DESC, id DESC) AS fuel_level,
  any_value(engine_temperature ORDER BY timestamp DESC, id DESC) AS engine_temperature,
  any_value(battery_voltage ORDER BY timestamp DESC, id DESC) AS battery_voltage
FROM (SELECT *, (floor(epoch(timestamp) / 60) + unnest(range(7))) * 60 AS minute FROM ${attributed})
WHERE minute >= epoch(timestamp) AND minute < epoch(timestamp) + 300
GROUP BY vehicle_id, minute
