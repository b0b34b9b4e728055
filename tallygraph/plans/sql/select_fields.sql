SELECT seq, n::INTEGER AS entry_no, id, pos, entry.node.itemId AS item_id, entry.node.price AS price
FROM invoice_documents, unnest(items."create") WITH ORDINALITY e (entry, n)
UNION ALL
SELECT seq, 0, id, pos, NULL, NULL FROM invoice_documents WHERE coalesce(len(items."create"), 0) = 0
