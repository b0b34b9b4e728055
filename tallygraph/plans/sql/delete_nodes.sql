-- uses: edges
WITH kept_invoices AS (
    SELECT id FROM invoice_nodes EXCEPT SELECT id FROM invoice_changes WHERE op = 'delete'
), kept_items AS (
    SELECT uid FROM item_nodes WHERE total IS NULL OR total <= 500 EXCEPT SELECT uid FROM item_changes
    WHERE op = 'delete'
)
SELECT 'Invoice' AS node_type, id AS node_key, count(uid) AS edges_before,
       count(uid) FILTER (uid IN (FROM kept_items)) AS edges_after
FROM kept_invoices LEFT JOIN edges USING (id)
GROUP BY id
UNION ALL
SELECT 'InvoiceItem', uid, count(id), count(id) FILTER (id IN (FROM kept_invoices))
FROM kept_items LEFT JOIN edges USING (uid)
GROUP BY uid
