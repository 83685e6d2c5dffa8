WITH lines AS (
  SELECT DISTINCT line_id, log_file, ingested_at, regexp_replace(line, '\r$', '') AS t FROM access_lines
), keyed AS (
  SELECT *, split_part(t, ' ', 1) AS ip FROM lines WHERE NOT regexp_matches(t, '^ +$')
)
SELECT ip, COUNT(DISTINCT line_id) AS hits FROM keyed GROUP BY ip
