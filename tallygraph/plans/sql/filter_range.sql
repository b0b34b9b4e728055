SELECT 'issued_march' AS filter_name, id AS node_key FROM invoice_nodes
WHERE issued BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
UNION ALL SELECT 'issued_after', id FROM invoice_nodes WHERE issued > DATE '2026-06-30'
UNION ALL SELECT 'price_above', uid FROM item_nodes WHERE price > 100
UNION ALL SELECT 'quantity_below', uid FROM item_nodes WHERE quantity < 1
UNION ALL SELECT 'total_between', uid FROM item_nodes WHERE total BETWEEN 10 AND 50
