WITH RECURSIVE links AS (
  SELECT DISTINCT vehicle_id, nullif(driving_license_number, '') AS license FROM car_telemetry WHERE vehicle_id <> ''),
reached(vehicle_id, member) AS (
  SELECT vehicle_id, vehicle_id FROM links
  UNION
  SELECT reached.vehicle_id, onward.vehicle_id
  FROM reached JOIN links ON links.vehicle_id = member JOIN links AS onward ON onward.license = links.license)
SELECT reached.vehicle_id, min(member) AS group_id, count(DISTINCT member) AS group_vehicles,
  count(DISTINCT license) AS group_drivers
FROM reached JOIN links ON links.vehicle_id = member
GROUP BY ALL
