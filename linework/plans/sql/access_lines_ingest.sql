WITH lines AS (
  SELECT DISTINCT line_id, log_file, ingested_at, regexp_replace(line, '\r$', '') AS line FROM access_lines
)
SELECT line_id, log_file, ingested_at, line,
       CASE WHEN regexp_matches(line, '^ +$') THEN NULL ELSE split_part(line, ' ', 1) END AS ip,
       regexp_matches(line, '^ *$') AS blank
FROM lines
