-- uses: txt_results
SELECT area, device_id, machine_no, product_code, process_date, expiry_date, expected_expiry,
    finding,
       coalesce(sum(actual_qty), 0)::BIGINT AS packs, count(DISTINCT store_code) AS store_count
FROM (
    SELECT r.*, process_date + shelf_days AS expected_expiry,
           CASE WHEN process_date IS NULL OR expiry_date IS NULL THEN 'unreadable_date'
                WHEN shelf_days IS NULL THEN 'no_shelf_life'
                WHEN expiry_date > expected_expiry THEN 'too_late'
                WHEN expiry_date < expected_expiry THEN 'too_early' END AS finding
    FROM txt_results r LEFT JOIN products USING (product_code)
)
WHERE finding IS NOT NULL
GROUP BY ALL
