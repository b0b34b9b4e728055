-- Each source invoice that has items, with the numbers of its items and of their faults.
SELECT i.id AS seq, i.id::VARCHAR AS id, i.issue_date AS issued, i.pos,
       count(*) AS item_count,
       count(*) FILTER (t.price IS NULL OR NOT isfinite(t.price)) AS bad_prices,
       count(*) FILTER (t.quantity IS NULL) AS bad_quantities,
       count(*) FILTER (t.price IS NULL OR NOT isfinite(t.price) OR t.quantity IS NULL) AS bad_items
FROM invoices i
JOIN invoice_items t ON t.invoice_id = i.id
GROUP BY ALL
