-- uses: source_documents
SELECT t.id::VARCHAR AS item_id, d.id AS invoice_id, d.issued::VARCHAR AS issued, d.pos, t.price,
       t.quantity::DOUBLE AS quantity, 1::BIGINT AS creates,
       (row_number() OVER (PARTITION BY d.seq ORDER BY t.id) + 249) // 250 AS request_no
FROM (SELECT * FROM source_documents QUALIFY sum(bad_items) OVER (ORDER BY seq) = 0) d
JOIN invoice_items t ON t.invoice_id = d.seq
