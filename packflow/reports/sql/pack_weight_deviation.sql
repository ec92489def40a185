-- uses: txt_results
WITH filled AS (
    SELECT area, device_id, machine_no, product_code, sum(actual_qty)::BIGINT AS packs,
           sum(actual_weight)::BIGINT AS weight, sum(actual_qty * nominal_weight)::BIGINT AS nominal
    FROM txt_results r JOIN products USING (product_code)
    WHERE r.pricing_mode = '0' AND actual_qty > 0 AND actual_weight > 0 AND nominal_weight > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (nominal), weight - nominal AS excess_weight, weight / nominal AS fill_ratio,
       sum(weight) OVER others / sum(nominal) OVER others AS others_fill_ratio
FROM filled
WINDOW others AS (PARTITION BY product_code
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
