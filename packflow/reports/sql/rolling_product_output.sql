-- uses: txt_results
WITH calendar AS (
    SELECT product_code,
           unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
               AS process_date
    FROM txt_results GROUP BY product_code
), daily AS (
    SELECT product_code, process_date, coalesce(sum(actual_qty), 0)::BIGINT AS packs
    FROM calendar LEFT JOIN txt_results USING (product_code, process_date) GROUP BY ALL
)
SELECT *, sum(packs) OVER (history ROWS 6 PRECEDING)::BIGINT AS packs_7d,
       lag(packs, 7) OVER history AS packs_week_before,
       sum(packs) OVER history::BIGINT AS packs_to_date
FROM daily
WINDOW history AS (PARTITION BY product_code ORDER BY process_date)
