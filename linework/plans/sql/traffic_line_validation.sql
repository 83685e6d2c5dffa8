WITH p AS (
  SELECT record_id, source_file, line, regexp_replace(line, '\r$', '') AS t FROM traffic_lines
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS f FROM p
), checked AS (
  SELECT record_id, source_file, line, CASE
    WHEN len(f) < 3 THEN 'too_few_fields'
    WHEN NOT (regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_up'
    WHEN NOT (regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) THEN 'bad_down'
    END AS reason
  FROM f
)
SELECT * FROM checked WHERE reason IS NOT NULL
