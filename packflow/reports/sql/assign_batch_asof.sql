-- uses: txt_results, batch_spans
SELECT pull_id, line_no, r.area, r.device_id, started_at, r.order_no AS loaded_order_no,
       if(b.ended_at <= started_at, NULL, b.order_no) AS event_order_no,
       event_order_no IS NOT NULL AND event_order_no IS DISTINCT FROM r.order_no AS reassigned
FROM txt_results r
LEFT JOIN batch_spans b ON b.area = r.area AND b.device_id = r.device_id AND opened_at <= started_at
QUALIFY row_number() OVER (PARTITION BY pull_id, line_no
    ORDER BY opened_at DESC, b.order_no DESC) = 1
