WITH per_line AS (
  SELECT log_file, line_id, COUNT(*) AS copies,
         bool_or(regexp_matches(regexp_replace(line, '\r$', ''), '^ *$')) AS blank
  FROM access_lines GROUP BY log_file, line_id
)
SELECT log_file, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE copies > 1) AS redelivered, COUNT(*) FILTER (WHERE blank) AS blank
FROM per_line GROUP BY log_file
