WITH p AS (
  SELECT line_id, file_name, byte_offset, line, regexp_replace(line, '\r$', '') AS t
  FROM interaction_lines WHERE byte_offset <> 0
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS f FROM p
), checked AS (
  SELECT line_id, file_name, byte_offset, line, CASE
    WHEN len(f) < 3 THEN 'too_few_fields'
    WHEN NOT (regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) THEN 'bad_action'
    END AS reason
  FROM f
)
SELECT * FROM checked WHERE reason IS NOT NULL
