SELECT area, device_id, file_name, file_id, strlen(file_text) AS byte_count,
       sha256(file_text) AS sha256,
       saved_at >= TIMESTAMP '2024-02-19' AND min(saved_at) OVER same < TIMESTAMP '2024-02-19'
           AS replaced
FROM exchange_files
WHERE direction = 'sent' AND NOT ends_with(file_name, '.tmp')
WINDOW same AS (PARTITION BY area, device_id, file_name)
QUALIFY row_number() OVER (same ORDER BY saved_at DESC, file_id DESC) = 1
