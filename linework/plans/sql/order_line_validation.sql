WITH p AS (
  SELECT line_id, source_file, line, regexp_replace(line, '\r$', '') AS t FROM order_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS f FROM p
), checked AS (
  SELECT line_id, source_file, line, CASE
    WHEN len(f) < 3 THEN 'too_few_fields'
    WHEN NOT regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'bad_price'
    END AS reason
  FROM f
)
SELECT * FROM checked WHERE reason IS NOT NULL
