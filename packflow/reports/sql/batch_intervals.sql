-- uses: batch_spans
SELECT area, device_id, order_no, opened_at, least(ended_at, next_start) AS closed_at,
       CASE WHEN ended_at IS NULL AND next_start IS NULL THEN 'open'
            WHEN next_start IS NULL OR ended_at <= next_start THEN 'end'
            ELSE 'next_start' END AS closed_by
FROM (
    SELECT *, lead(opened_at) OVER (PARTITION BY area, device_id ORDER BY opened_at, order_no)
                  AS next_start
    FROM batch_spans
)
