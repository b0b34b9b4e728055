-- uses: edges
SELECT t.uid, CASE WHEN i.id IS NULL THEN 'unresolved' ELSE 'repaired' END AS action, count(e.id) AS edges_before,
       i.id AS dst, max(edge_date) FILTER (e.id = i.id) AS edge_date
FROM item_nodes t LEFT JOIN edges e ON e.uid = t.uid LEFT JOIN invoice_nodes i ON i.id = t.invoice_id
GROUP BY t.uid, i.id
HAVING edges_before <> 1
