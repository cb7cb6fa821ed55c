WITH kept AS (SELECT *, ${window}
  FROM ${events} WHERE topic IN ('aggregation_general', 'diagnostics', 'aggregation_car')),
general AS (
  SELECT window_start, window_end, count(*) FILTER (topic = 'aggregation_general' AND ${speeding}) AS speed_fuel_count
  FROM kept GROUP BY ALL),
diagnostics AS (SELECT window_start, ${fault_means} FROM kept WHERE topic = 'diagnostics' GROUP BY ALL),
car AS (SELECT window_start, ${overall_tire_means}, ${engine_means}
  FROM kept WHERE topic = 'aggregation_car' GROUP BY ALL),
fronts AS (SELECT max(timestamp) AS front FROM kept GROUP BY topic)
SELECT * FROM general LEFT JOIN diagnostics USING (window_start) LEFT JOIN car USING (window_start)
WHERE window_end + INTERVAL 5 SECOND <= (SELECT min(front) FROM fronts HAVING count(*) = 3)
