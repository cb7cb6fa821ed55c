(engine_status IN ('OK', 'NOT OK'))
