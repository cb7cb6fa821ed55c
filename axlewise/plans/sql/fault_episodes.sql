SELECT first_id, vehicle_id, started_at, last_at AS last_fault_at, ended_at AS cleared_at, readings,
  max_engine_temperature, min_battery_voltage
FROM ${status_runs}
WHERE engine_status = 'NOT OK'
