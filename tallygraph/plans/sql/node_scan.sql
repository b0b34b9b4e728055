SELECT *, 'InvoiceItem:PGInvoice' AS labels FROM item_nodes
