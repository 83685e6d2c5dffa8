WITH p AS (
  SELECT record_id, source_file, line, regexp_replace(line, '\r$', '') AS t FROM traffic_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS f FROM p
), v AS (
  SELECT record_id, source_file, f[1] AS phone, TRY_CAST(f[2] AS BIGINT) AS up, TRY_CAST(f[3] AS BIGINT) AS down,
         string_split(source_file, '/')[-2] AS day
  FROM f
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$')
), totals AS (
  SELECT phone, CAST(SUM(up) AS BIGINT) AS up, CAST(SUM(down) AS BIGINT) AS down,
         CAST(SUM(up) + SUM(down) AS BIGINT) AS total, COUNT(*) AS records,
         CASE substr(phone, 1, 3) WHEN '133' THEN 0 WHEN '135' THEN 1 WHEN '137' THEN 2 WHEN '138' THEN 3 ELSE 4 END AS bucket
  FROM v GROUP BY phone
)
SELECT CAST(bucket AS INTEGER) AS bucket, COUNT(*) AS phones, CAST(SUM(records) AS BIGINT) AS records,
       CAST(SUM(up) AS BIGINT) AS up, CAST(SUM(down) AS BIGINT) AS down, CAST(SUM(total) AS BIGINT) AS total
FROM totals GROUP BY bucket
