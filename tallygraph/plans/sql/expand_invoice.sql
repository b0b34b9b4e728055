-- uses: links
SELECT t.uid, t.item_id, count(id) OVER (PARTITION BY t.uid) AS invoice_count, id, issued, pos
FROM item_nodes t
LEFT JOIN links l ON l.uid = t.uid
QUALIFY row_number() OVER (PARTITION BY t.uid ORDER BY id) = 1
