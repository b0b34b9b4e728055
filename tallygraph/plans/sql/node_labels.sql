SELECT node_id, list_has_all(labels, ['InvoiceItem', 'PGInvoice']) AS readable,
       array_to_string(list_sort(list_distinct(labels || ['InvoiceItem', 'PGInvoice'])), ':') AS labels_after
FROM raw_nodes
WHERE list_has_any(labels, ['InvoiceItem', 'PGInvoice'])
