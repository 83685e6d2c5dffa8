WITH p AS (
  SELECT file_name, regexp_replace(line, '\r$', '') AS t FROM interaction_lines WHERE byte_offset <> 0
)
SELECT t AS line, COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files FROM p GROUP BY t HAVING COUNT(*) > 1
