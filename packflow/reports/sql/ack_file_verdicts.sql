-- uses: ack_files
WITH overruled AS (
    SELECT file_id FROM ack_rows fatal JOIN ack_rows summary USING (file_id)
    WHERE fatal.row_class = 'fatal' AND summary.row_class = 'summary'
      AND summary.line_no > fatal.line_no
), judged AS (
    SELECT ack_files.*,
           if(order_type IN (111, 112, 113, 114, 115, 120), 'delete', 'send') AS mode,
           file_id IN (FROM overruled) AS summary_follows
    FROM ack_files LEFT JOIN work_orders USING (order_id)
)
SELECT file_id, mode, fatal_rows, tolerated_rows, accepted, failed,
       if(mode = 'send' AND summary_follows, false, failed) AS legacy_failed,
       CASE WHEN mode = 'delete' THEN NULL
            WHEN summary_follows THEN 'SFD001NO'
            WHEN tag IN ('RFD001', 'RFM001', 'RFM002') THEN 'S' || tag[2:] || 'OK'
       END AS legacy_write_back
FROM judged
