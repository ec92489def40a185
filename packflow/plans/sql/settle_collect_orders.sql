-- uses: servable_orders, all_pulls
SELECT o.order_id, o.area, o.device_id,
       count(*) FILTER (NOT broken) AS good_pulls,
       count(*) FILTER (broken) AS broken_pulls,
       coalesce(sum(data_lines) FILTER (NOT broken), 0)::BIGINT AS collected_lines,
       if(good_pulls > 0, 2, 3) AS order_status,
       if(good_pulls > 0, '', 'every result file was malformed') AS memo
FROM servable_orders o
JOIN all_pulls p ON p.order_id = o.order_id AND p.source = if(device_family = 'csv', 'csv', 'txt')
WHERE order_type = 20
GROUP BY o.order_id, o.area, o.device_id
