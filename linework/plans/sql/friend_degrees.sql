WITH p AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM friend_lists
), kept AS (
  SELECT line_id, split_part(t, ':', 1) AS person, substr(t, strpos(t, ':') + 1) AS rest
  FROM p WHERE strpos(t, ':') > 0
), edges AS (
  SELECT DISTINCT person, friend FROM (SELECT person, unnest(string_split(rest, ',')) AS friend FROM kept)
  WHERE friend <> ''
), pairs AS (
  SELECT a.person AS person_a, b.person AS person_b, a.friend
  FROM edges a JOIN edges b ON a.friend = b.friend AND a.person < b.person
), ids AS (
  SELECT person FROM kept UNION SELECT friend FROM edges
)
SELECT i.person,
       (SELECT COUNT(*) FROM edges e WHERE e.person = i.person) AS out_degree,
       (SELECT COUNT(*) FROM edges e WHERE e.friend = i.person) AS in_degree
FROM ids i
