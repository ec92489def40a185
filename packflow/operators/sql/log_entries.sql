-- The entry lines of all logs.
SELECT log_id, line_no, log_date + try_cast(p[1] AS TIME) AS logged_at,
       p[2] AS area, p[3] AS device_id, p[4] AS step, array_to_string(p[5:], '^') AS message
FROM (SELECT *, string_split(raw_line, '^') AS p FROM log_lines)
WHERE len(p) >= 5 AND regexp_full_match(p[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
