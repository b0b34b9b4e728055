SELECT id, issued, pos, seq AS last_seq
FROM (
    SELECT id, issued, pos, NULL::BIGINT AS seq, 'upsert' AS op FROM invoice_nodes
    UNION ALL
    SELECT id, issued, pos, seq, op FROM invoice_changes WHERE id IS NOT NULL AND op IN ('upsert', 'delete')
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1 AND op = 'upsert'
