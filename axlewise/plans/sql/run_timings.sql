SELECT log_file, min(line_no) AS first_line_no, count(*) AS batches, sum(seconds) AS total_seconds,
  first(seconds ORDER BY line_no) AS first_seconds, list_avg(list(seconds ORDER BY line_no)[2:]) AS warm_seconds,
  300 * count(*) / nullif(sum(seconds), 0) AS rows_per_second
FROM (SELECT *, count(*) FILTER (batch_index = 0) OVER (PARTITION BY log_file ORDER BY line_no) AS run
  FROM ${chunk_lines})
GROUP BY log_file, run
