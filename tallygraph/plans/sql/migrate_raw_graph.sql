-- uses: node_faults
WITH invalid AS (
    SELECT node_id FROM node_faults WHERE rule <> 'unknown'
), moved_invoices AS (
    SELECT min(node_id) AS node_id, text AS invoice_id
    FROM node_properties
    WHERE role = 'invoice' AND property = 'id' AND node_id NOT IN (FROM invalid)
    GROUP BY text
), moved_items AS (
    SELECT src AS node_id, min(invoice_id) AS invoice_id
    FROM raw_edges JOIN moved_invoices ON node_id = dst
    WHERE edge_type = 'BELONGS_TO' AND src IN (SELECT node_id FROM typed_nodes WHERE role = 'item' EXCEPT FROM invalid)
    GROUP BY src
    HAVING count(DISTINCT dst) = 1
)
SELECT node_id, CASE WHEN node_id IN (FROM invalid) THEN 'invalid' WHEN invoice_id IS NOT NULL THEN 'migrated'
                     WHEN role = 'invoice' THEN 'duplicate' ELSE 'unlinked' END AS status, invoice_id
FROM typed_nodes LEFT JOIN (FROM moved_invoices UNION ALL FROM moved_items) USING (node_id)
WHERE role IS NOT NULL
