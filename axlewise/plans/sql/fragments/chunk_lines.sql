(SELECT log_file, line_no, TRY_CAST(part.index AS BIGINT) AS batch_index, TRY_CAST(part.seconds AS DOUBLE) AS seconds
 FROM (SELECT *, regexp_extract(line_text, 'batch # ([0-9]{1,18}), time: ${seconds} s\s*$', ['index',
   'seconds']) AS part
       FROM run_log)
 WHERE part.index <> '')
