-- Each store as the fields of an SFM002 record from the third on.
SELECT *,
       [store_code, store_name, store_note, '1', store_seq::VARCHAR, route_code]
       || string_split('1,1,3,3,1,1,0,0,0,0,0,0,,,,', ',')
       || [label_a, label_b] AS cells
FROM stores
