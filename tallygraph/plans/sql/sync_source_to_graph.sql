-- uses: source_documents, links
WITH steps AS (
    SELECT coalesce(l.id, t.invoice_id::VARCHAR) AS id, count(*) FILTER (l.uid IS NULL) AS items_inserted,
           count(*) FILTER (l.price <> t.price OR l.quantity <> t.quantity::DOUBLE) AS items_updated,
           count(*) FILTER (t.id IS NULL) AS items_unlinked
    FROM invoice_items t FULL JOIN links l ON l.id = t.invoice_id::VARCHAR AND l.item_id = t.id::VARCHAR
    GROUP BY 1
)
SELECT d.id, CASE WHEN g.id IS NULL THEN 'inserted'
                  WHEN d.issued IS DISTINCT FROM g.issued OR d.pos IS DISTINCT FROM g.pos THEN 'updated'
                  ELSE 'unchanged' END AS action,
       items_inserted, items_updated, items_unlinked
FROM source_documents d LEFT JOIN invoice_nodes g ON g.id = d.id JOIN steps s ON s.id = d.id
WHERE bad_items = 0
