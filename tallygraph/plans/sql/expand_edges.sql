-- uses: edges
SELECT uid, item_id, price, edge_date, id, issued, pos
FROM edges
WHERE edge_date >= DATE '2025-06-01' AND price > 20 AND pos IS NOT NULL
