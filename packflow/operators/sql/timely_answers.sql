-- For each sent CSV file, the last acknowledgement of its order that was not saved before it.
-- uses: ack_files
SELECT x.file_id, arg_max(failed, a.file_id) AS failed
FROM exchange_files x
JOIN ack_files a ON a.order_id = x.order_id AND x.file_name = 'S' || a.tag[2:] || '.csv'
JOIN exchange_files reply ON reply.file_id = a.file_id AND reply.saved_at >= x.saved_at
WHERE x.direction = 'sent' AND a.tag[1] = 'R'
GROUP BY x.file_id
