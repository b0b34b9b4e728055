WITH RECURSIVE renames AS (
    SELECT DISTINCT seq, id, new_id FROM invoice_changes WHERE op = 'rename' AND id IS NOT NULL AND new_id IS NOT NULL
), trail AS (
    SELECT id, id AS final_id, 0::BIGINT AS hops, NULL::BIGINT AS last_seq FROM invoice_nodes
    UNION ALL
    SELECT t.id, arg_min(r.new_id, r.seq), t.hops + 1, min(r.seq)
    FROM trail t JOIN renames r ON r.id = t.final_id AND coalesce(r.seq > t.last_seq, true)
    GROUP BY t.id, t.hops
)
SELECT * FROM trail WHERE hops > 0 QUALIFY hops = max(hops) OVER (PARTITION BY id)
