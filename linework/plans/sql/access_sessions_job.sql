WITH p AS (
  SELECT DISTINCT line_id, regexp_replace(line, '\r$', '') AS t FROM access_lines
), s AS (
  SELECT line_id, split_part(t, ' ', 1) AS ip,
         regexp_extract(t, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}', 1) AS stamp,
         regexp_extract(t, '^[^\[]*\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} ([+-][0-9]{4})', 1) AS zone FROM p
), timed AS (
  SELECT line_id, ip, try_strptime(stamp, '%d/%b/%Y:%H:%M:%S')
         - to_minutes(CAST(zone[1] || '1' AS INT) * (CAST(zone[2:3] AS INT) * 60 + CAST(zone[4:5] AS INT))) AS time
  FROM s WHERE stamp <> ''
), starts AS (
  SELECT *, CASE WHEN time > lag(time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
  FROM timed WHERE time IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY time, line_id)
), numbered AS (
  SELECT *, SUM(fresh) OVER (PARTITION BY ip ORDER BY time, line_id) AS visit FROM starts
)
SELECT ip, MIN(time) AS visit_start, MAX(time) AS visit_end, COUNT(*) AS hits FROM numbered GROUP BY ip, visit
