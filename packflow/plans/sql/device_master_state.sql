-- uses: file_lines
SELECT area, device_id, record_type, record_key, file_id, line_text,
       count(*) OVER same AS times_sent
FROM (
    SELECT *, f[1] AS record_type,
           CASE f[1] WHEN 'SFM001' THEN f[4] WHEN 'SFM008' THEN f[3] || '/' || f[4] ELSE f[3] END
               AS record_key
    FROM file_lines
    WHERE direction = 'sent' AND regexp_full_match(file_name, 'SFM00[125-9]\.csv')
      AND file_name = f[1] || '.csv'
)
WHERE record_key IS NOT NULL
WINDOW same AS (PARTITION BY area, device_id, record_type, record_key)
QUALIFY row_number() OVER (same ORDER BY saved_at DESC, file_id DESC, line_no DESC) = 1
    AND f[2] <> '3'
