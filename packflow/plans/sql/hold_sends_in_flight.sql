-- uses: routed_orders, deliveries
WITH last_files AS (
    SELECT *, file_name[:-5] AS file_key FROM exchange_files
    WHERE direction = 'sent' AND regexp_matches(file_name, '^HST(00[0-9]{2}|0201)\.TXT$|\.csv$')
    QUALIFY row_number() OVER (PARTITION BY area, device_id, file_name
                               ORDER BY saved_at DESC, file_id DESC) = 1
), picked_up AS (
    SELECT f.file_id FROM last_files f JOIN deliveries d USING (file_id, area, device_id, file_key)
    WHERE file_name ^@ 'HST00' AND if(seen_at IS NULL,
        sent_at + INTERVAL 30 SECOND <= TIMESTAMP '2024-03-04',
        EXISTS (FROM transfer_events g
                WHERE g.event_kind = 'marker_gone' AND g.event_at >= d.seen_at
                  AND g.area = f.area AND g.device_id = f.device_id AND g.file_key = f.file_key))
    UNION
    SELECT f.file_id FROM last_files f JOIN transfer_events USING (area, device_id, file_key)
    WHERE NOT file_name ^@ 'HST00' AND event_kind = 'reply' AND event_at >= saved_at
), in_flight AS (
    SELECT area, device_id, file_key, saved_at FROM last_files ANTI JOIN picked_up USING (file_id)
    WHERE order_id IN (SELECT order_id FROM work_orders WHERE order_status = 1)
)
SELECT order_id, area, device_id, order_type,
       coalesce(list(file_key ORDER BY file_key) FILTER (saved_at IS NOT NULL), []) AS busy_keys,
       min(saved_at) AS waiting_since, count(saved_at) > 0 AS held
FROM (SELECT order_id, unnest(file_keys) AS file_key FROM routed_orders WHERE route = 'file')
JOIN work_orders USING (order_id)
ANTI JOIN (FROM exchange_files WHERE direction = 'sent' AND NOT ends_with(file_name, '.tmp'))
USING (order_id)
LEFT JOIN in_flight USING (area, device_id, file_key)
GROUP BY order_id, area, device_id, order_type
