WITH p AS (
  SELECT split_part(source_file, '/', -2) < '20261016' AS early, string_split(regexp_replace(line, '\r$', ''), ' ') AS f FROM traffic_lines
), r AS (
  SELECT early, f[1] AS phone, TRY_CAST(f[2] AS BIGINT) AS up, TRY_CAST(f[3] AS BIGINT) AS down FROM p
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$')
), s AS (
  SELECT phone, CAST(SUM(up) FILTER (early) AS BIGINT) AS up_before, CAST(SUM(down) FILTER (early) AS BIGINT) AS down_before,
         CAST(SUM(up) FILTER (NOT early) AS BIGINT) AS up_after, CAST(SUM(down) FILTER (NOT early) AS BIGINT) AS down_after
  FROM r GROUP BY phone
)
SELECT phone, up_before, down_before, up_before + down_before AS total_before, up_after, down_after,
       up_after + down_after AS total_after,
       COALESCE(up_after + down_after, 0) - COALESCE(up_before + down_before, 0) AS change FROM s
