-- uses: source_documents, links
SELECT id, issued, pos, 'stored' AS origin, (SELECT count(*) FROM links l WHERE l.id = i.id) AS item_count
FROM invoice_nodes i
UNION ALL
SELECT id, issued, pos, 'loaded', item_count
FROM source_documents
WHERE id NOT IN (SELECT id FROM invoice_nodes)
QUALIFY sum(bad_items) OVER (ORDER BY seq) = 0
