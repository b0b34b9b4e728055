SELECT 'invoices' AS table_name, id, 'no_items' AS reason
FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM invoice_items t WHERE t.invoice_id = i.id)
UNION ALL
SELECT 'invoice_items', id, CASE WHEN invoice_id IS NULL THEN 'null_invoice' ELSE 'unknown_invoice' END
FROM invoice_items t
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE t.invoice_id = i.id)
