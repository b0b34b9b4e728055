-- uses: links
SELECT t.uid, count(id) AS invoice_count,
       first(id ORDER BY length(id), id) AS shortest_id, last(id ORDER BY length(id), id) AS longest_id,
       first(pos ORDER BY length(pos), pos) FILTER (pos IS NOT NULL) AS shortest_pos,
       last(pos ORDER BY length(pos), pos) FILTER (pos IS NOT NULL) AS longest_pos
FROM item_nodes t
LEFT JOIN links l ON l.uid = t.uid AND issued < DATE '2026-07-01'
GROUP BY t.uid
