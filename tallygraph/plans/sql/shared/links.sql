-- uses: edges
-- Each linked pair of invoice and item, once.
SELECT DISTINCT * EXCLUDE (edge_date) FROM edges
