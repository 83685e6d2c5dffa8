WITH p AS (
  SELECT line_id, host, regexp_replace(line, '\r$', '') AS t FROM app_log_lines
), tok AS (
  SELECT line_id, host, split_part(t, ' ', 1) AS token FROM p WHERE NOT regexp_matches(t, '^ +$')
), named AS (
  SELECT token, CASE
    WHEN regexp_matches(token, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(token, '%Y-%m-%d')
    WHEN regexp_matches(token, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN try_strptime(token, '%Y/%m/%d')
    WHEN regexp_matches(token, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(token, '%d-%b-%Y')
    WHEN regexp_matches(token, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
      THEN try_strptime(substr(token, 1, 10), '%Y-%m-%d')
    END AS d
  FROM tok
)
SELECT CAST(d AS DATE) AS day, COUNT(*) AS lines, COUNT(DISTINCT token) AS spellings
FROM named WHERE d IS NOT NULL GROUP BY 1
