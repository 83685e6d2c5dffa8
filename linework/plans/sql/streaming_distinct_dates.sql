WITH p AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM app_log_lines
)
SELECT split_part(t, ' ', 1) AS date, MIN(line_id) AS first_line_id
FROM p WHERE NOT regexp_matches(t, '^ +$') GROUP BY 1
