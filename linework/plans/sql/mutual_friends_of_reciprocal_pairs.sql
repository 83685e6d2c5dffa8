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
), rec AS (
  SELECT a.person AS person_a, a.friend AS person_b
  FROM edges a JOIN edges b ON a.person = b.friend AND a.friend = b.person WHERE a.person < a.friend
)
SELECT r.person_a, r.person_b, list_sort(list(p.friend)) AS friends
FROM rec r JOIN pairs p USING (person_a, person_b)
WHERE p.friend <> r.person_a AND p.friend <> r.person_b
GROUP BY r.person_a, r.person_b
