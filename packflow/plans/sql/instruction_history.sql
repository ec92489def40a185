WITH marked AS (
    SELECT *,
           action_code <> 3 AND NOT coalesce(
               lag(action_code) OVER feed <> 3
               AND lag(content) OVER feed IS NOT DISTINCT FROM content, false) AS opens
    FROM (SELECT DISTINCT *, (run_no, process_date, qty, unit_price, special_price) AS content
          FROM instruction_changes)
    WINDOW feed AS (PARTITION BY area, device_id, order_no, shift_no, product_code, store_code
                    ORDER BY changed_at, change_id)
)
SELECT change_id, area, device_id, order_no, shift_no, product_code, store_code,
       run_no, process_date, qty, unit_price, special_price,
       (count(*) FILTER (opens) OVER feed)::INT AS version_no,
       changed_at AS valid_from,
       lead(changed_at) OVER feed AS valid_to,
       lead(if(opens, 'change', 'delete')) OVER feed AS ended_by
FROM marked
WHERE opens OR action_code = 3
WINDOW feed AS (PARTITION BY area, device_id, order_no, shift_no, product_code, store_code
                ORDER BY changed_at, change_id)
QUALIFY opens
