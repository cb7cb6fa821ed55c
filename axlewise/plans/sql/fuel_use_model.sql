WITH steps AS (
  SELECT epoch(timestamp - lag(timestamp) OVER w) AS seconds, lag(fuel) OVER w - fuel AS fall,
    seconds / 3600 * speed AS x, seconds / 3600 * CAST(speed AS DOUBLE) ** 3 AS z
  FROM (SELECT *, TRY_CAST(round(fuel_level::DOUBLE, 1) AS DECIMAL(4, 1)) AS fuel FROM ${attributed})
  WHERE speed BETWEEN 10 AND 140 AND fuel_level BETWEEN 5 AND 45
  WINDOW w AS ${timeline}),
sums AS (
  SELECT count(*) AS steps_used, sum(x * x) AS xx, sum(z * z) AS zz, sum(x * z) AS xz, sum(x * fall) AS xy,
    sum(z * fall) AS zy,
    if(xx * zz - xz * xz > 1e-12 * xx * zz, xx * zz - xz * xz, NULL) AS determinant
  FROM steps
  WHERE seconds <= 60 AND abs(fall) <= 1)
SELECT speed, 100 * ((xy * zz - zy * xz) + (zy * xx - xy * xz) * speed * speed) / determinant AS fuel_per_100,
  steps_used
FROM (SELECT *, CAST(unnest(range(10, 141, 10)) AS INTEGER) AS speed FROM sums)
