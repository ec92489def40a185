-- uses: txt_results
WITH judged AS (
    SELECT *,
           CASE WHEN pricing_mode NOT IN ('0', '1') THEN 'unknown_mode'
                WHEN unit_price + actual_qty + actual_amount IS NULL THEN 'unreadable'
                WHEN pricing_mode = '0' AND actual_weight IS NULL THEN 'unreadable'
                WHEN pricing_mode = '1' AND actual_amount <> unit_price * actual_qty
                    THEN 'wrong_amount'
                WHEN pricing_mode = '0' AND unit_price * actual_weight NOT BETWEEN
                     (actual_amount - actual_qty) * 1000 AND (actual_amount + actual_qty) * 1000
                    THEN 'wrong_amount' END AS finding
    FROM txt_results
)
SELECT pull_id, line_no, area, device_id, product_code, pricing_mode, actual_amount,
       CASE WHEN finding <> 'wrong_amount' THEN NULL
            WHEN pricing_mode = '1' THEN unit_price * actual_qty
            ELSE unit_price * actual_weight // 1000 END AS expected_amount,
       finding
FROM judged WHERE finding IS NOT NULL
