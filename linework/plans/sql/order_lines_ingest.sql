WITH p AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM order_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS f FROM p
)
SELECT line_id, f[1] AS order_id, f[2] AS product_id, CAST(f[3] AS DOUBLE) AS price,
       CASE WHEN len(f) > 3 THEN array_to_string(f[4:], ' ') END AS extra
FROM f
WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
