(regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(latitude AS DECIMAL(38, 30))) <= 90
 AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(longitude AS DECIMAL(38, 30))) <= 180)
