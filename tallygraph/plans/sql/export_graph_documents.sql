-- uses: edges
SELECT i.id, strftime(i.issued, '%Y-%m-%d') AS issued, i.pos, item_id, invoice_id, price, quantity, total,
       strftime(edge_date, '%Y-%m-%d') AS edge_date
FROM invoice_nodes i
LEFT JOIN edges e ON e.id = i.id
QUALIFY row_number() OVER (PARTITION BY i.id, uid ORDER BY e.edge_date DESC NULLS LAST) = 1
