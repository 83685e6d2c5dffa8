WITH lines AS (
  SELECT DISTINCT line_id, log_file, ingested_at, regexp_replace(line, '\r$', '') AS t FROM access_lines
), s AS (
  SELECT *, split_part(t, ' ', 1) AS ip,
         try_strptime(regexp_extract(t, '^[^\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})', 1),
                      '%d/%b/%Y:%H:%M:%S %z') AS event_time
  FROM lines
), w AS (
  SELECT *, date_trunc('hour', event_time) AS window_start FROM s WHERE event_time IS NOT NULL
)
SELECT ip, window_start, COUNT(DISTINCT line_id) AS hits
FROM w WHERE ingested_at <= window_start + INTERVAL 3 HOUR GROUP BY ip, window_start
