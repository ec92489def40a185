-- uses: all_results
SELECT product_code, process_date, sum(actual_qty)::BIGINT AS packs,
       count(DISTINCT (area, device_id, machine_no)) AS machine_count,
       list_sort(list(DISTINCT r.store_code)) AS store_codes,
       count(DISTINCT r.store_code) FILTER (s.store_code IS NULL) AS unknown_stores,
       list_sort(list_distinct(list(route_code))) AS route_codes,
       min(started_at) AS first_started_at, max(ended_at) AS last_ended_at
FROM all_results r LEFT JOIN stores s USING (store_code)
WHERE process_date IS NOT NULL AND actual_qty > 0
GROUP BY ALL
