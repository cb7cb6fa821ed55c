WITH limits AS (
  SELECT vehicle_id, list_sort(list(battery_voltage))[(count(*) + 19) // 20] AS low_limit, count(*) AS history_readings
  FROM car_telemetry
  WHERE battery_voltage IS NOT NULL
  GROUP BY vehicle_id
  HAVING count(*) >= 20)
SELECT partition_no, offset_no, vehicle_id, timestamp, battery_voltage, low_limit, history_readings
FROM ${vehicle_events} JOIN limits USING (vehicle_id)
WHERE battery_voltage < low_limit
