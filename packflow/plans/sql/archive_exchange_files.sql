SELECT archive_path, file_id, saved_at::DATE AS archive_date, strlen(file_text) AS byte_count,
       sha256(file_text) AS sha256, count(*) OVER same - 1 AS collisions
FROM (
    SELECT *, concat_ws('/', area, device_id,
                        if(direction = 'sent', 'SendDataBackup', 'RcvDataBackup'),
                        strftime(saved_at, '%Y%m%d%H%M%S') || file_name) AS archive_path
    FROM exchange_files WHERE NOT ends_with(file_name, '.tmp')
)
WINDOW same AS (PARTITION BY archive_path)
QUALIFY file_id = min(file_id) OVER same
