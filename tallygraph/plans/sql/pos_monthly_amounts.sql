-- uses: links
SELECT i.pos, date_trunc('month', i.issued)::DATE AS month_start, count(DISTINCT i.id) AS invoice_count,
       count(uid) AS item_count, coalesce(round(sum(price * quantity), 6), 0) AS amount
FROM invoice_nodes i
LEFT JOIN links l ON l.id = i.id
GROUP BY ALL
