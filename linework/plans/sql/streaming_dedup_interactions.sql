WITH p AS (
  SELECT regexp_replace(line, '\r$', '') AS t FROM interaction_lines WHERE byte_offset <> 0
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS f FROM p
)
SELECT DISTINCT t AS line, f[1] AS user_id, f[2] AS item_id, CAST(TRY_CAST(f[3] AS BIGINT) AS INTEGER) AS action
FROM f WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
