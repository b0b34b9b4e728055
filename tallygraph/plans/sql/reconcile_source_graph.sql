-- uses: source_documents, links
WITH source_items AS (
    SELECT d.id, t.id::VARCHAR AS item_id, price, quantity::DOUBLE AS quantity
    FROM source_documents d JOIN invoice_items t ON t.invoice_id = d.seq
), graph_items AS (
    SELECT id, item_id, price, quantity FROM links
), missing AS (
    SELECT id, count(*) AS n FROM (FROM source_items EXCEPT ALL FROM graph_items) GROUP BY id
), extra AS (
    SELECT id, count(*) AS n FROM (FROM graph_items EXCEPT ALL FROM source_items) GROUP BY id
), sides AS (
    SELECT coalesce(s.id, g.id) AS id,
           CASE WHEN g.id IS NULL THEN 'source_only' WHEN s.id IS NULL THEN 'graph_only' END AS side,
           CASE WHEN side IS NULL THEN s.issued IS DISTINCT FROM g.issued
               OR s.pos IS DISTINCT FROM g.pos END AS header_differs
    FROM source_documents s FULL JOIN invoice_nodes g ON s.id = g.id
)
SELECT id, coalesce(side,
           CASE WHEN header_differs OR missing.n > 0 OR extra.n > 0 THEN 'differs' ELSE 'same' END) AS status,
       header_differs, coalesce(missing.n, 0) AS items_missing, coalesce(extra.n, 0) AS items_extra
FROM sides LEFT JOIN missing USING (id) LEFT JOIN extra USING (id)
