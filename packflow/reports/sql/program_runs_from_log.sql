-- uses: log_entries
WITH starts AS (
    SELECT log_id, line_no, split_part(message[12:], ',', 1) AS area,
           split_part(message, ',', 2) AS device_id, logged_at AS run_start
    FROM log_entries WHERE step = 'enter' AND regexp_full_match(message, 'arguments: [^,]+,[^,]+,')
), members AS (
    SELECT e.log_id, e.line_no AS own_line, logged_at, step, message, max(s.line_no) AS line_no
    FROM (FROM log_entries ANTI JOIN starts USING (log_id, line_no)) e
    JOIN starts s USING (log_id, area, device_id)
    WHERE s.line_no < e.line_no
    GROUP BY ALL
)
SELECT log_id, line_no, area, device_id, run_start, greatest(run_start, max(logged_at)) AS run_end,
       count(own_line) AS entries, count(*) FILTER (message ^@ 'ERROR:') AS errors,
       last(step ORDER BY own_line) AS last_step
FROM starts LEFT JOIN members USING (log_id, line_no)
GROUP BY log_id, line_no, area, device_id, run_start
