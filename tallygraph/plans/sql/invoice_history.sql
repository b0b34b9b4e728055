WITH steps AS (
    SELECT id, NULL::BIGINT AS seq, 'upsert' AS op, issued, pos FROM invoice_nodes
    UNION
    SELECT id, seq, op, issued, pos FROM invoice_changes WHERE id IS NOT NULL AND op IN ('upsert', 'delete')
), turns AS (
    SELECT * FROM steps
    WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
    QUALIFY op <> lag(op, 1, 'delete') OVER w
         OR (op = 'upsert' AND (issued IS DISTINCT FROM lag(issued) OVER w OR pos IS DISTINCT FROM lag(pos) OVER w))
)
SELECT id, count(*) FILTER (op = 'upsert') OVER w AS version_no, issued, pos, seq AS from_seq,
       lead(seq) OVER w AS to_seq
FROM turns
WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
QUALIFY op = 'upsert'
