-- The listed order types.
SELECT * FROM (VALUES
    (20, 1), (120, 2), (111, 3), (112, 3), (113, 3), (114, 3), (115, 3), (10, 4),
    (11, 5), (12, 5), (13, 5), (14, 5), (15, 6), (21, 7)
) AS listed (order_type, priority)
