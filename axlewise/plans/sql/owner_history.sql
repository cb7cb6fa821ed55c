WITH marked AS (
  SELECT *, driving_license_number IS DISTINCT FROM lag(driving_license_number) OVER ${timeline} AS changes
  FROM ${attributed}
  WHERE driving_license_number IS NOT NULL)
SELECT vehicle_id, period_no, driving_license_number,
  last(owner_name ORDER BY timestamp, id) FILTER (owner_name <> '') AS owner_name, min(timestamp) AS valid_from,
  lead(min(timestamp)) OVER (PARTITION BY vehicle_id ORDER BY period_no) AS valid_to, count(*) AS readings
FROM (SELECT *, count(*) FILTER (changes) OVER ${timeline} AS period_no FROM marked)
GROUP BY vehicle_id, period_no, driving_license_number
