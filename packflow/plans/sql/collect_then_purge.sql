-- uses: servable_orders, all_pulls, csv_data_lines
WITH stocked AS (
    SELECT DISTINCT l.area, l.device_id
    FROM csv_data_lines l JOIN servable_orders o USING (order_id)
    WHERE order_type = 120 AND device_family = 'csv' AND NOT broken AND f[3] <> ''
)
SELECT o.order_id, o.area, o.device_id, device_family,
       count(*) FILTER (NOT broken) AS good_pulls,
       count(*) FILTER (broken) AS broken_pulls,
       coalesce(sum(data_lines) FILTER (NOT broken), 0)::BIGINT AS stored_lines,
       CASE WHEN device_family = 'smd' OR good_pulls > 0 THEN 'purge'
            WHEN broken_pulls > 0 THEN 'hold_broken'
            ELSE 'hold_missing' END AS decision,
       CASE WHEN decision = 'purge' AND device_family <> 'csv' THEN 'HST0125.TXT'
            WHEN decision = 'purge' AND count(stocked.area) > 0 THEN 'SFD003.csv' END AS purge_file
FROM servable_orders o
LEFT JOIN stocked USING (area, device_id)
LEFT JOIN all_pulls p ON p.order_id = o.order_id AND p.source = o.device_family
WHERE order_type = 120
GROUP BY o.order_id, o.area, o.device_id, device_family
