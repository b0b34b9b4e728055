-- uses: links
SELECT i.id, i.issued, i.pos, count(uid) OVER (PARTITION BY i.id) AS item_count, uid, price, quantity
FROM invoice_nodes i
LEFT JOIN links l ON l.id = i.id AND quantity > 2
