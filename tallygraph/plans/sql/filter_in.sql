SELECT 'pos_in' AS filter_name, id AS node_key FROM invoice_nodes WHERE pos IN ('SHP-0002', 'KSK-0003', 'NULL', '')
UNION ALL SELECT 'pos_not_in', id FROM invoice_nodes WHERE pos NOT IN ('SHP-0002', 'KSK-0003', 'NULL', '')
UNION ALL SELECT 'issued_in', id FROM invoice_nodes
WHERE issued IN (DATE '1970-01-01', DATE '2025-01-01', DATE '2099-12-31')
UNION ALL SELECT 'quantity_not_in', uid FROM item_nodes WHERE quantity NOT IN (1, 2, 3, 4)
