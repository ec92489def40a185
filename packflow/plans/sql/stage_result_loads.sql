SELECT pull_id, area, device_id, max(order_no) AS order_no, loaded_at, count(*) AS staged_rows,
       count(DISTINCT raw_line[:128]) AS distinct_rows,
       coalesce(sum(try_cast(regexp_extract(raw_line[30:33], '^[0-9]+$') AS INT)), 0)::BIGINT
           AS packs
FROM result_lines
GROUP BY pull_id, area, device_id, loaded_at
HAVING min(length(raw_line)) >= 128
