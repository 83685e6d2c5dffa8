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
), counts AS (
  SELECT person_a, person_b, COUNT(*) AS common FROM pairs GROUP BY ALL
), both_ways AS (
  SELECT person_a AS person, person_b AS candidate, common FROM counts
  UNION ALL SELECT person_b, person_a, common FROM counts
), fresh AS (
  SELECT * FROM both_ways b
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.person = b.person AND e.friend = b.candidate)
), ranked AS (
  SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY common DESC, candidate) AS INTEGER) AS rank,
         candidate, common FROM fresh
)
SELECT * FROM ranked WHERE rank <= 10
