TRY_CAST(floor(TRY_CAST(latitude AS DECIMAL(33, 30)) * 100) AS INTEGER) AS cell_lat,
TRY_CAST(floor(TRY_CAST(longitude AS DECIMAL(33, 30)) * 100) AS INTEGER) AS cell_lon
