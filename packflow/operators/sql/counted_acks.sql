-- The last acknowledgement of each order and name.
-- uses: ack_files
SELECT * FROM ack_files
WHERE order_id IS NOT NULL
QUALIFY file_id = max(file_id) OVER (PARTITION BY order_id, file_name)
