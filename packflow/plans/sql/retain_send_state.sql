-- uses: file_lines, timely_answers, deliveries
WITH records AS (
    SELECT *, file_name[:-5] AS record_type, file_name ^@ 'SFM' AS is_csv,
           CASE WHEN NOT is_csv THEN nullif(f[2], '') WHEN f[1] = 'SFM001' THEN f[4]
                WHEN f[1] = 'SFM008' THEN f[3] || '/' || f[4] ELSE f[3] END AS record_key
    FROM file_lines
    WHERE direction = 'sent' AND record_key IS NOT NULL AND f[1] = if(is_csv, record_type, 'CS')
      AND regexp_full_match(file_name, 'SFM00[125-9]\.csv|HST00(2[1279]|3[0-3])\.TXT')
), last_records AS (
    SELECT *, count(*) OVER same AS times_sent FROM records
    WINDOW same AS (PARTITION BY area, device_id, record_type, record_key)
    QUALIFY row_number() OVER (same ORDER BY saved_at DESC, file_id DESC, line_no DESC) = 1
), clears AS (
    SELECT area, device_id, 'HST00' || file_name[6:7] AS record_type, max(saved_at) AS cleared_at
    FROM exchange_files
    WHERE direction = 'sent' AND regexp_full_match(file_name, 'HST01(2[129]|33)\.TXT')
    GROUP BY ALL
)
SELECT area, device_id, record_type, record_key, file_id, line_text, times_sent,
       CASE WHEN is_csv AND f[2] = '3' THEN 'deleted'
            WHEN saved_at <= cleared_at THEN 'cleared'
            WHEN failed THEN 'rejected'
            WHEN NOT failed THEN 'ok'
            WHEN NOT is_csv AND file_id IN (
                SELECT file_id FROM deliveries WHERE seen_at IS NULL OR gone_at IS NOT NULL
            ) THEN 'ok'
            ELSE 'sent' END AS record_state,
       saved_at > TIMESTAMP '2024-03-01' AS backup_kept
FROM last_records
LEFT JOIN clears USING (area, device_id, record_type)
LEFT JOIN timely_answers USING (file_id)
