-- uses: links
SELECT * FROM invoice_nodes WHERE id NOT IN (SELECT id FROM links WHERE total > 50)
