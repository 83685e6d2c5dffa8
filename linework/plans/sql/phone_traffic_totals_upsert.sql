WITH p AS (
  SELECT record_id, source_file, regexp_replace(line, '\r$', '') AS t FROM traffic_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS f FROM p
), v AS (
  SELECT source_file, f[1] AS phone, TRY_CAST(f[2] AS BIGINT) AS up, TRY_CAST(f[3] AS BIGINT) AS down
  FROM f
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$')
)
SELECT phone, CAST(SUM(up) AS BIGINT) AS up, CAST(SUM(down) AS BIGINT) AS down,
       CAST(SUM(up) + SUM(down) AS BIGINT) AS total, COUNT(DISTINCT source_file) AS files
FROM v GROUP BY phone
