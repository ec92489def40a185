-- uses: ack_files
WITH exported AS (
    SELECT area, device_id, file_name[:-5] AS file_key, count(DISTINCT file_id) AS sent_files,
           count(*) FILTER (f[1] = if(file_name ^@ 'HST', 'CS', file_name[:-5])) AS exported_rows
    FROM file_lines
    WHERE direction = 'sent' AND regexp_full_match(file_name,
        'HST00[0-9]{2}\.TXT|SF[MD][0-9]{3}\.csv')
    GROUP BY ALL
)
SELECT e.area, e.device_id, file_key, sent_files, exported_rows,
       if(file_key ^@ 'S', count(file_id), NULL) AS reply_files,
       if(file_key ^@ 'S', coalesce(sum(accepted), 0), NULL)::BIGINT AS accepted_rows,
       if(file_key ^@ 'S', coalesce(sum(fatal_rows + tolerated_rows), 0), NULL)::BIGINT
           AS error_rows
FROM exported e
LEFT JOIN ack_files a ON a.area = e.area AND a.device_id = e.device_id AND tag = 'R' || file_key[2:]
GROUP BY e.area, e.device_id, file_key, sent_files, exported_rows
