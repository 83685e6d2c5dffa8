WITH p AS (
  SELECT line_id, file_name, byte_offset, line, regexp_replace(line, '\r$', '') AS t
  FROM interaction_lines WHERE byte_offset <> 0
), f AS (
  SELECT *, CASE WHEN regexp_replace(t, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS f FROM p
), r AS (
  SELECT DISTINCT t, f[1] AS user_id, f[2] AS item_id, TRY_CAST(f[3] AS BIGINT) AS action
  FROM f WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
), prefs AS (
  SELECT user_id, item_id, CAST(SUM(action + 1) AS BIGINT) AS pref FROM r GROUP BY user_id, item_id
), cooc AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*) AS n_users
  FROM prefs a JOIN prefs b ON a.user_id = b.user_id GROUP BY a.item_id, b.item_id
), scores AS (
  SELECT p.user_id, c.item_b AS item_id, CAST(SUM(p.pref * c.n_users) AS BIGINT) AS score
  FROM prefs p JOIN cooc c ON p.item_id = c.item_a GROUP BY p.user_id, c.item_b
)
SELECT item_a, item_b, n_users FROM cooc
