-- uses: source_documents
SELECT id, issued, pos, CASE bad_items WHEN 0 THEN 'loaded' ELSE 'quarantined' END AS status, item_count, bad_items,
       CASE bad_items WHEN 0 THEN item_count ELSE 0 END AS items_stored
FROM source_documents
