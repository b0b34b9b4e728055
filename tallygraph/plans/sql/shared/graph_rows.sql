-- Every stored node and edge, as it is.
SELECT 'Invoice' AS element, id AS node_key, issued, pos FROM invoice_nodes
UNION ALL BY NAME
SELECT 'InvoiceItem' AS element, uid AS node_key, item_id, invoice_id, price, quantity, total FROM item_nodes
UNION ALL BY NAME
SELECT 'BELONGS_TO' AS element, src AS node_key, dst, edge_date FROM belongs_to
