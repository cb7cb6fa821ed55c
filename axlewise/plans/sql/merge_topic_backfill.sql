WITH lacking AS (
  SELECT ${fields}, min((partition_no, offset_no)) AS first_message
  FROM (SELECT * FROM ${messages} WHERE topic = 'database' AND NOT malformed UNION ALL BY NAME SELECT *
    FROM car_telemetry)
  GROUP BY ALL
  HAVING count(id) = 0)
SELECT id, ${fields}, false AS inserted FROM car_telemetry
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM car_telemetry) + row_number() OVER (ORDER BY first_message), ${fields}, true
FROM lacking
