-- uses: links
SELECT i.id, i.issued, i.pos, count(uid) AS item_count, coalesce(round(sum(price * quantity), 6), 0) AS amount
FROM invoice_nodes i
LEFT JOIN links USING (id)
GROUP BY ALL
