-- uses: counted_acks
SELECT order_id, count(*) AS reply_files, count(*) FILTER (a.failed) AS failed_files,
       bool_or(a.failed) AS failed, min(file_name) FILTER (a.failed) AS first_failed_file,
       last(a.failed ORDER BY file_name) AS last_file_failed,
       failed_files > 0 AND NOT last_file_failed AS masked
FROM counted_acks a GROUP BY order_id
