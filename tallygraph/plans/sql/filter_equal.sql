SELECT 'pos_equal' AS filter_name, id AS node_key FROM invoice_nodes WHERE pos = 'WEB-0001'
UNION ALL SELECT 'pos_not', id FROM invoice_nodes WHERE pos <> 'WEB-0001'
UNION ALL SELECT 'pos_absent', id FROM invoice_nodes WHERE pos IS NULL
UNION ALL SELECT 'issued_equal', id FROM invoice_nodes WHERE issued = DATE '2025-01-01'
UNION ALL SELECT 'quantity_equal', uid FROM item_nodes WHERE quantity = 3
UNION ALL SELECT 'total_present', uid FROM item_nodes WHERE total IS NOT NULL
