(SELECT *, lead(started_at) OVER (PARTITION BY vehicle_id ORDER BY run_no) AS ended_at
 FROM (
   SELECT vehicle_id, run_no, engine_status, first(id ORDER BY timestamp, id) AS first_id,
     min(timestamp) AS started_at, max(timestamp) AS last_at, count(*) AS readings,
     max(engine_temperature) AS max_engine_temperature, min(battery_voltage) AS min_battery_voltage
   FROM (
     SELECT *, count(*) FILTER (changes) OVER ${timeline} AS run_no
     FROM (SELECT *, engine_status IS DISTINCT FROM lag(engine_status) OVER ${timeline} AS changes
           FROM ${attributed} WHERE ${known_status}))
   GROUP BY ALL))
