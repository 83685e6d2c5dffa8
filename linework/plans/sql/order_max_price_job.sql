WITH p AS (
  SELECT line_id, source_file, line, regexp_replace(line, '\r$', '') AS t FROM order_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS f FROM p
), v AS (
  SELECT line_id, f[1] AS order_id, f[2] AS product_id, CAST(f[3] AS DOUBLE) AS price
  FROM f
  WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
SELECT order_id, MAX(price) AS max_price FROM v GROUP BY order_id
