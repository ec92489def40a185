-- Each pending order with the keys of the files that it sends.
-- uses: registry, priorities
WITH listed (order_type, txt, csv) AS (VALUES
    (20, ['HST0124', 'HST0201'], ['SFD002']),
    (120, ['HST0124', 'HST0201', 'HST0125'], ['SFD002', 'SFD003']),
    (111, ['HST0121'], ['SFM001']), (112, ['HST0122'], ['SFM002']), (113, ['HST0129'], ['SFM005']),
    (114, ['HST0133'], ['SFM007']), (115, ['HST0123'], ['SFD001']),
    (11, ['HST0021'], ['SFM001']), (12, ['HST0022'], ['SFM002']), (13, ['HST0029'], ['SFM005']),
    (14, ['HST0031', 'HST0033', 'HST0032', 'HST0030'], ['SFM006', 'SFM007', 'SFM008', 'SFM009']),
    (15, ['HST0023'], ['SFD001'])
)
SELECT order_id,
       CASE WHEN usable IS NOT TRUE THEN 'bad_device' WHEN priority IS NULL THEN 'unroutable'
            WHEN txt IS NULL THEN 'no_file' ELSE 'file' END AS route,
       CASE WHEN device_family = 'csv' THEN csv
            WHEN device_family = 'smd' AND order_type = 120 THEN ['HST0125']
            WHEN device_family = 'smd' AND order_type = 14 THEN txt || ['HST0027']
            WHEN device_version = 2 AND order_type = 15 THEN ['HST0025']
            ELSE txt END AS file_keys
FROM work_orders
LEFT JOIN registry USING (area, device_id)
LEFT JOIN priorities USING (order_type)
LEFT JOIN listed USING (order_type)
WHERE order_status = 1
