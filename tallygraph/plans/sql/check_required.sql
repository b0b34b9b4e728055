WITH entries AS (
    SELECT seq, id, entry.node AS node, 'items.create[' || (n - 1) || '].node' AS path
    FROM invoice_documents, unnest(items."create") WITH ORDINALITY e (entry, n)
)
SELECT seq, 'id' AS path, id FROM invoice_documents WHERE id IS NULL
UNION ALL SELECT seq, path, id FROM entries WHERE node IS NULL
UNION ALL SELECT seq, path || '.itemId', id FROM entries WHERE node IS NOT NULL AND node.itemId IS NULL
UNION ALL SELECT seq, path || '.invoiceId', id FROM entries WHERE node IS NOT NULL AND node.invoiceId IS NULL
UNION ALL SELECT seq, path || '.price', id FROM entries WHERE node IS NOT NULL AND node.price IS NULL
UNION ALL SELECT seq, path || '.quantity', id FROM entries WHERE node IS NOT NULL AND node.quantity IS NULL
