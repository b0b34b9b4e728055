-- uses: edges
WITH doomed AS (
    SELECT id FROM edges WHERE quantity < 0 AND edge_date < DATE '2026-01-01'
), fates AS (
    SELECT uid, id, quantity < 0 OR id IN (FROM doomed) AS removed FROM edges
), nodes AS (
    SELECT 'Invoice' AS node_type, id AS node_key, id IN (FROM doomed) AS deleted, removed
    FROM invoice_nodes LEFT JOIN fates USING (id)
    UNION ALL
    SELECT 'InvoiceItem', uid, quantity < 0, removed FROM item_nodes LEFT JOIN fates USING (uid)
)
SELECT node_type, node_key, deleted, count(*) FILTER (removed) AS edges_removed,
       count(*) FILTER (NOT removed) AS edges_left
FROM nodes
GROUP BY ALL
HAVING deleted OR edges_removed > 0
