-- uses: edges
WITH node_values AS (
    SELECT 'Invoice' AS element, id AS node_key, 'id' AS path, id IS NULL AS missing, true AS finite FROM invoice_nodes
    UNION ALL
    SELECT 'InvoiceItem', uid, unnest(['uid', 'item_id', 'invoice_id', 'price', 'quantity', 'total']),
           unnest([uid IS NULL, item_id IS NULL, invoice_id IS NULL, price IS NULL, quantity IS NULL, false]),
           unnest([true, true, true, isfinite(price), isfinite(quantity), isfinite(total)])
    FROM item_nodes
)
SELECT element, node_key, path, CASE WHEN missing THEN 'missing' ELSE 'not_finite' END AS rule
FROM node_values WHERE missing OR NOT finite
UNION ALL
SELECT element, node_key, path, 'repeated_key' FROM node_values WHERE path IN ('id', 'uid')
GROUP BY element, node_key, path HAVING count(node_key) > 1
UNION ALL
SELECT 'InvoiceItem', uid, 'BELONGS_TO', 'one_parent' FROM item_nodes t
WHERE (SELECT count(*) FROM belongs_to WHERE src = t.uid AND dst IN (SELECT id FROM invoice_nodes)) <> 1
UNION ALL
SELECT 'BELONGS_TO', src, 'src', 'dangling' FROM belongs_to ANTI JOIN item_nodes ON uid = src
UNION ALL
SELECT 'BELONGS_TO', src, 'dst', 'dangling' FROM belongs_to ANTI JOIN invoice_nodes ON id = dst
UNION ALL
SELECT 'BELONGS_TO', uid, 'dst', 'disagrees' FROM edges WHERE invoice_id <> id
