WITH steps AS (
  SELECT vehicle_id, fuel - lag(fuel) OVER ${timeline} AS rise,
    CAST(odometer AS BIGINT) - lag(odometer) OVER ${timeline} AS advance,
    rise <= 5 AND advance BETWEEN 0 AND 20 AS driven
  FROM (SELECT *, TRY_CAST(round(fuel_level::DOUBLE, 1) AS DECIMAL(4, 1)) AS fuel FROM ${attributed})
  WHERE odometer IS NOT NULL AND fuel_level BETWEEN 5 AND 45)
SELECT vehicle_id, count(*) FILTER (rise > 5) AS refuels,
  CAST(sum(if(rise > 5, rise, 0)) AS DECIMAL(18, 1)) AS fuel_added,
  CAST(sum(if(driven, advance, 0)) AS BIGINT) AS distance,
  CAST(sum(if(driven, -rise, 0)) AS DECIMAL(18, 1)) AS fuel_used,
  100 * CAST(fuel_used AS DOUBLE) / nullif(distance, 0) AS fuel_per_100
FROM steps
GROUP BY vehicle_id
