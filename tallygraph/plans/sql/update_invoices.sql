WITH steps AS (
    SELECT id, NULL::BIGINT AS seq, issued, pos, ['issued', 'pos'] AS set_fields FROM invoice_nodes
    UNION
    SELECT id, seq, issued, pos, set_fields FROM invoice_changes
    WHERE op = 'update' AND id IN (SELECT id FROM invoice_nodes)
)
SELECT id, last(issued ORDER BY seq NULLS FIRST) FILTER (list_contains(set_fields, 'issued')) AS issued,
       last(pos ORDER BY seq NULLS FIRST) FILTER (list_contains(set_fields, 'pos')) AS pos, count(seq) AS requests
FROM steps
GROUP BY id
