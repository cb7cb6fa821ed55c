WITH parts AS (
  SELECT *, regexp_extract(line_text, 'full DB , time: ${seconds} s\s*$', 1) AS full_seconds,
    regexp_extract(line_text, '^\s*(\w+\.py): ${seconds} ?s\s*$', ['name', 'seconds']) AS of_script
  FROM run_log)
SELECT log_file, line_no, 'chunk' AS kind, batch_index, CAST(NULL AS VARCHAR) AS script, seconds FROM ${chunk_lines}
UNION ALL
SELECT log_file, line_no, 'full_table', NULL, NULL, TRY_CAST(full_seconds AS DOUBLE) FROM parts WHERE full_seconds <> ''
UNION ALL
SELECT log_file, line_no, 'script', NULL, of_script.name, TRY_CAST(of_script.seconds AS DOUBLE)
  FROM parts WHERE of_script.name <> ''
