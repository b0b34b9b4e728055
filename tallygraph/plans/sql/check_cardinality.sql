-- uses: edges
SELECT uid, t.item_id, count(id) AS edge_count, count(DISTINCT id) AS invoice_count,
       CASE invoice_count WHEN 0 THEN 'no_invoice' WHEN 1 THEN 'repeated_edge' ELSE 'many_invoices' END AS rule
FROM item_nodes t LEFT JOIN edges USING (uid)
GROUP BY uid, t.item_id
HAVING edge_count <> 1
