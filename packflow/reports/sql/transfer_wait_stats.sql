-- uses: log_entries
SELECT area, device_id, split_part(message, ' ', 3) AS file_name, count(*) AS waits,
       median(waited)::DOUBLE AS median_seconds, max(waited) AS max_seconds,
       sum(waited)::BIGINT AS total_seconds
FROM (
    SELECT *, try_cast(regexp_extract(message, '([0-9]+) 秒$', 1) AS BIGINT) AS waited
    FROM log_entries
    WHERE regexp_full_match(message, ' 下傳 [^ ]+( 並等待消失\.)? 共花費:[0-9]{1,9} 秒')
)
GROUP BY ALL
