WITH lengths AS (
  SELECT (epoch_us(coalesce(ended_at, last_at)) - epoch_us(started_at)) // 60000000 AS spell_minutes,
    count(ended_at) AS faults, count(*) - count(ended_at) AS censored
  FROM ${status_runs}
  WHERE engine_status = 'OK'
  GROUP BY ALL)
SELECT spell_minutes, at_risk, faults, censored, product(1 - faults / at_risk) OVER (ORDER BY spell_minutes) AS survival
FROM (SELECT *, CAST(sum(faults + censored) OVER (ORDER BY spell_minutes DESC) AS BIGINT) AS at_risk FROM lengths)
