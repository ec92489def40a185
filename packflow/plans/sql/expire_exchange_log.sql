-- uses: log_entries
SELECT log_id,
       coalesce(max(logged_at), min(log_date)::TIMESTAMP) AS last_written_at,
       last_written_at <= TIMESTAMP '2024-02-29 12:00:00' AS expired,
       count(*) AS line_count,
       sum(strlen(raw_line))::BIGINT AS byte_count
FROM log_lines LEFT JOIN log_entries USING (log_id, line_no)
GROUP BY log_id
