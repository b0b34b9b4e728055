-- uses: edges
SELECT 'Invoice' AS node_type, id AS node_key, (SELECT count(*) FROM edges e WHERE e.id = i.id) AS edges_removed
FROM invoice_nodes i
WHERE issued < DATE '2025-03-01'
UNION ALL
SELECT 'InvoiceItem', uid, count(*)
FROM edges
GROUP BY uid
HAVING bool_or(issued < DATE '2025-03-01' OR (quantity < 1 AND starts_with(pos, 'KSK-')))
