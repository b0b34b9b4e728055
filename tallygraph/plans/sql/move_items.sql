SELECT uid, target_id AS dst, edge_date, (SELECT count(*) FROM belongs_to WHERE src = uid) AS edges_removed,
       t.invoice_id
FROM item_changes JOIN item_nodes t USING (uid)
WHERE op = 'move' AND target_id IN (SELECT id FROM invoice_nodes)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1
