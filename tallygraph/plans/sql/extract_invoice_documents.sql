SELECT i.id AS seq, i.id::VARCHAR AS id, strftime(i.issue_date, '%Y-%m-%d') AS issued, i.pos,
       count(*) OVER (PARTITION BY i.id) AS item_count,
       t.id::VARCHAR AS item_id, i.id::VARCHAR AS invoice_id, t.price, t.quantity::DOUBLE AS quantity
FROM invoices i
JOIN invoice_items t ON t.invoice_id = i.id
