WITH p AS (
  SELECT DISTINCT line_id, regexp_replace(line, '\r$', '') AS t FROM access_lines
), r AS (
  SELECT split_part(t, ' ', 1) AS client,
         regexp_extract(t, '^[^"]*"[A-Za-z]+ ([^ ]+) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-)( |$)', ['target', 'status', 'size']) AS f
  FROM p WHERE regexp_matches(t, '^[^"]*"[A-Za-z]+ ([^ ]+) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-)( |$)')
)
SELECT split_part(f.target, '?', 1) AS path, COUNT(*) AS requests, COUNT(DISTINCT client) AS clients,
       COUNT(*) FILTER (f.status LIKE '4%') AS client_errors, COUNT(*) FILTER (f.status LIKE '5%') AS server_errors,
       CAST(SUM(CASE WHEN f.size = '-' THEN 0 ELSE CAST(f.size AS BIGINT) END) AS BIGINT) AS bytes
FROM r GROUP BY 1
