-- For each open send or clear order on a usable device, the free text of each of its records.
-- An instruction that is not due by its state is listed too, as it is sent again after a clear.
-- uses: registry, freshly_staged
WITH orders AS (
    SELECT order_id, o.area, o.device_id, order_type, device_family,
           device_family = 'csv' AS is_csv, if(guid IS NULL, w.order_no, o.order_no) AS order_no
    FROM work_orders o JOIN registry USING (area, device_id)
    LEFT JOIN (FROM workspace_status
               QUALIFY status_row = min(status_row) OVER (PARTITION BY area, device_id)
    ) w USING (area, device_id)
    WHERE order_status IN (0, 1) AND usable AND (is_csv OR order_type < 100)
), named AS (
    SELECT o.*, send_state, i.product_code || i.store_code AS codes, p, s,
           p.product_code IS NOT NULL AS has_product, s.store_code IS NOT NULL AS has_store
    FROM orders o
    JOIN freshly_staged i ON i.area = o.area AND i.device_id = o.device_id
                         AND (order_type > 100 OR i.order_no = o.order_no)
    LEFT JOIN products p ON p.product_code = i.product_code
    LEFT JOIN stores s ON s.store_code = i.store_code
)
SELECT order_id, order_type, true AS due,
       [p.product_code, p.pricing_mode, p.product_name] || if(is_csv AND order_type = 11, (
           SELECT coalesce(list(label_text), []) FROM label_texts
           WHERE text_code = CASE text_kind WHEN 'origin' THEN p.origin_code
                                            WHEN 'storage' THEN p.storage_code END), []) AS texts
FROM named WHERE order_type IN (11, 111) AND has_product
UNION ALL
SELECT order_id, order_type, true, [s.store_code, s.store_name]
       || if(is_csv, [s.store_note, s.route_code, s.label_a, s.label_b], [])
FROM named WHERE order_type IN (12, 112) AND has_store
UNION ALL
SELECT order_id, order_type, send_state IN ('new', 'rejected'), [codes, p.pricing_mode]
FROM named WHERE order_type = 15 AND has_product AND (has_store OR NOT is_csv)
UNION ALL
SELECT order_id, order_type, true, [codes, p.pricing_mode]
FROM named WHERE order_type = 115 AND send_state IN ('ok', 'sent')
UNION ALL
SELECT order_id, order_type, true, [if(is_csv AND text_kind = 'tray', label_text[:10], label_text)]
FROM orders JOIN label_texts
  ON order_type IN (13, 113) AND text_kind IN ('origin', 'additive')
  OR order_type = 114 AND text_kind = 'shift'
  OR order_type = 14 AND text_kind IN ('storage', 'shift', 'advert')
  OR order_type = 14 AND text_kind = 'message' AND device_family = 'smd'
  OR order_type = 14 AND text_kind = 'tray'
     AND (NOT is_csv OR 'tray_group' IN (SELECT text_kind FROM label_texts))
