-- Every order with the status that its acknowledgements give it.
-- uses: counted_acks
WITH answered AS (
    SELECT order_id, count(*) AS replies,
           first(error_text ORDER BY file_name) FILTER (failed) AS error_text
    FROM counted_acks GROUP BY order_id
), awaited AS (
    SELECT order_id, count(DISTINCT file_name) AS files FROM exchange_files
    WHERE direction = 'sent' AND ends_with(file_name, '.csv') AND file_name <> 'SFD002.csv'
    GROUP BY order_id
), judged AS (
    SELECT *, CASE WHEN order_status <> 1 THEN NULL WHEN error_text IS NOT NULL THEN 3
                   WHEN replies >= coalesce(files, 0) THEN 2 END AS new_status
    FROM work_orders LEFT JOIN answered USING (order_id) LEFT JOIN awaited USING (order_id)
)
SELECT order_id, coalesce(new_status, order_status) AS order_status,
       CASE new_status WHEN 3 THEN error_text[:200] WHEN 2 THEN '' ELSE memo END AS memo,
       new_status IS NOT NULL AS changed
FROM judged
