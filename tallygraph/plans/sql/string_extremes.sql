SELECT 'item_id' AS field_name, first(item_id ORDER BY length(item_id), item_id) AS shortest,
       last(item_id ORDER BY length(item_id), item_id) AS longest
FROM item_nodes
UNION ALL
SELECT 'invoice_id', first(invoice_id ORDER BY length(invoice_id), invoice_id),
       last(invoice_id ORDER BY length(invoice_id), invoice_id)
FROM item_nodes
