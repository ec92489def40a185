-- uses: txt_results
WITH margins AS (
    SELECT area, product_code, sum(actual_amount)::BIGINT AS amount, sum(spent)::BIGINT
        AS total_cost
    FROM (SELECT *, CASE pricing_mode WHEN '1' THEN unit_cost * actual_qty
                                      WHEN '0' THEN unit_cost * actual_weight // 1000 END AS spent
          FROM txt_results)
    WHERE spent IS NOT NULL AND actual_amount IS NOT NULL
    GROUP BY ALL
)
SELECT area,
       row_number() OVER (PARTITION BY area ORDER BY amount - total_cost DESC, product_code)::INT
           AS margin_rank,
       product_code, product_name, amount, total_cost, amount - total_cost AS margin
FROM margins LEFT JOIN products USING (product_code)
QUALIFY margin_rank <= 10
