SELECT count(*) AS batches, round(avg(seconds), 4) AS avg_seconds,
  round(avg(300 / nullif(seconds, 0)), 2) AS avg_rows_per_second
FROM ${chunk_lines}
