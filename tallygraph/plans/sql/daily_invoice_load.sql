-- uses: source_documents
SELECT t.id::VARCHAR AS item_id, d.id AS invoice_id, d.issued, d.pos, t.price, t.quantity::DOUBLE AS quantity,
       NULL::DOUBLE AS total, NULL::DATE AS edge_date
FROM (SELECT * FROM source_documents QUALIFY sum(bad_items) OVER (ORDER BY seq) = 0) d
JOIN invoice_items t ON t.invoice_id = d.seq
