-- Each raw node with the name of its label set and its role in the schema.
SELECT *, coalesce(array_to_string(list_sort(list_distinct(labels)), ':'), '') AS node_type,
       CASE WHEN list_contains(labels, 'Invoice') THEN 'invoice'
            WHEN list_has_all(labels, ['InvoiceItem', 'PGInvoice']) THEN 'item' END AS role
FROM raw_nodes
