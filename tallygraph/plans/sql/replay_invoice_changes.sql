WITH steps AS (
    SELECT id, NULL::BIGINT AS seq, 'upsert' AS op, issued, pos, NULL::VARCHAR[] AS set_fields FROM invoice_nodes
    UNION
    SELECT id, seq, op, issued, pos, set_fields FROM invoice_changes
    WHERE id IS NOT NULL AND op IN ('upsert', 'update', 'delete')
), since_reset AS (
    SELECT * FROM steps
    QUALIFY count(*) FILTER (op <> 'update') OVER (
        PARTITION BY id ORDER BY seq NULLS FIRST ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
)
SELECT id, last(issued ORDER BY seq NULLS FIRST) FILTER (op = 'upsert'
           OR list_contains(set_fields, 'issued')) AS issued,
       last(pos ORDER BY seq NULLS FIRST) FILTER (op = 'upsert' OR list_contains(set_fields, 'pos')) AS pos,
       max(seq) AS last_seq
FROM since_reset
GROUP BY id
HAVING bool_or(op = 'upsert')
