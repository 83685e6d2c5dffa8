WITH p AS (
  SELECT record_id, source_file, regexp_replace(line, '\r$', '') AS t FROM traffic_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS f FROM p
)
SELECT record_id, f[1] AS phone, TRY_CAST(f[2] AS BIGINT) AS up, TRY_CAST(f[3] AS BIGINT) AS down,
       string_split(source_file, '/')[-2] AS day
FROM f
WHERE len(f) >= 3 AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$')
