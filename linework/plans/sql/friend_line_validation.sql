SELECT line_id, line, 'no_colon' AS reason FROM friend_lists
WHERE strpos(regexp_replace(line, '\r$', ''), ':') = 0
