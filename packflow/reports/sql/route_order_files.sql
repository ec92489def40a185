-- uses: routed_orders
SELECT order_id, file_seq::INT AS file_seq, route,
       file_key || if(file_key ^@ 'HST', '.TXT', '.csv') AS request_file,
       CASE WHEN file_key = 'HST0201' THEN 'DEV0301.TXT'
            WHEN file_key = 'SFD002' THEN 'RFD100.csv'
            WHEN file_key ^@ 'S' THEN 'R' || file_key[2:] || '_ANS.csv'
            WHEN file_key ^@ 'HST00' THEN file_key || '.DEV' END AS awaited_file
FROM (SELECT *, unnest(file_keys) AS file_key, generate_subscripts(file_keys, 1) AS file_seq
      FROM routed_orders WHERE route = 'file')
UNION ALL
SELECT order_id, 0, route, NULL, NULL FROM routed_orders WHERE route <> 'file'
