SELECT grain, date_trunc(grain, timestamp) AS period_start, count(*) AS readings,
  count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT vehicle_id) FILTER (${speeding}) AS speeding_vehicles,
  ${fleet_measures}
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM car_telemetry WHERE timestamp IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'total', NULL, count(*), count(DISTINCT vehicle_id), count(DISTINCT vehicle_id) FILTER (${speeding}),
  ${fleet_measures}
FROM car_telemetry
