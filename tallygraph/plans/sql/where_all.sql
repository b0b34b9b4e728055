-- uses: links
SELECT * FROM invoice_nodes
WHERE id IN (SELECT id FROM links WHERE total > 10 EXCEPT SELECT id FROM links WHERE total <= 10)
