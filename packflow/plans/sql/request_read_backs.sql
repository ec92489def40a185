-- uses: registry
WITH datasets(dataset, code, changers) AS (
    VALUES ('products', '21', ['0021', '0121']), ('stores', '22', ['0022', '0122']),
           ('instructions', '23', ['0023', '0025', '0123']),
           ('additives', '29', ['0029', '0129']), ('shifts', '33', ['0033', '0133'])
), changed AS (
    SELECT area, device_id, dataset, code, max(saved_at) AS last_changed_at
    FROM exchange_files JOIN datasets ON file_name IN ['HST' || key || '.TXT' FOR key IN changers]
    WHERE direction = 'sent' GROUP BY ALL
), answered AS (
    SELECT area, device_id, code, max(saved_at) AS last_read_at
    FROM (FROM read_back_files UNION ALL BY NAME FROM exchange_files WHERE direction = 'received')
    JOIN datasets ON file_name = 'DEV03' || code || '.TXT' GROUP BY ALL
)
SELECT area, device_id, dataset, 'HST02' || code || '.TXT' AS file_name,
       last_changed_at, last_read_at
FROM changed JOIN registry USING (area, device_id) LEFT JOIN answered USING (area, device_id, code)
WHERE usable AND device_family <> 'csv' AND (last_read_at > last_changed_at) IS NOT TRUE
