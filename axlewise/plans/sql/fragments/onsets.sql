(SELECT * FROM ${attributed} WHERE ${known_status}
 QUALIFY engine_status = 'NOT OK' AND lag(engine_status) OVER ${timeline} = 'OK')
