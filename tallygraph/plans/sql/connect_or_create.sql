WITH used AS (
    SELECT * FROM item_changes
    WHERE op = 'connect_or_create' AND uid IN (SELECT uid FROM item_nodes) AND target_id IS NOT NULL
), targets AS (
    SELECT id, false AS invoice_created, issued, pos FROM invoice_nodes
    UNION ALL
    SELECT target_id, true, on_create.issued, on_create.pos FROM used
    WHERE target_id NOT IN (SELECT id FROM invoice_nodes)
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq) = 1
)
SELECT uid AS src, id AS dst, edge_date,
       NOT EXISTS (SELECT 1 FROM belongs_to b WHERE b.src = uid AND b.dst = id) AS edge_created,
       invoice_created, issued, pos
FROM used JOIN targets ON id = target_id
QUALIFY row_number() OVER (PARTITION BY uid, id ORDER BY seq DESC) = 1
