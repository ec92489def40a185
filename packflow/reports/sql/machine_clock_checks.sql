-- uses: txt_results
SELECT area, device_id, machine_no, count(*) AS records,
       count(*) FILTER (ended_at < previous_end) AS out_of_order,
       count(*) FILTER (ended_at > loaded_at) AS future_records,
       floor(max(epoch(ended_at - loaded_at)) FILTER (ended_at > loaded_at))::BIGINT
           AS max_ahead_seconds
FROM (SELECT *, lag(ended_at) OVER (PARTITION BY pull_id ORDER BY line_no) AS previous_end
      FROM txt_results WHERE ended_at IS NOT NULL)
GROUP BY ALL
