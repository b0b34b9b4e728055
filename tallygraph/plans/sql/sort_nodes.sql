SELECT id, issued, pos, row_number() OVER (ORDER BY pos NULLS LAST, issued DESC NULLS FIRST, id) AS row_no
FROM invoice_nodes
