WITH p AS (
  SELECT line_id, host, regexp_replace(line, '\r$', '') AS t FROM app_log_lines
), tok AS (
  SELECT line_id, host, split_part(t, ' ', 1) AS token FROM p WHERE NOT regexp_matches(t, '^ +$')
)
SELECT DISTINCT token AS date FROM tok
