WITH pairs AS (
    SELECT DISTINCT uid AS src, target_id AS dst FROM item_changes
    WHERE op = 'disconnect' AND uid IS NOT NULL AND target_id IS NOT NULL
), remaining AS (
    SELECT * FROM belongs_to ANTI JOIN pairs USING (src, dst)
)
SELECT src, dst, (SELECT count(*) FROM belongs_to b WHERE b.src = p.src AND b.dst = p.dst) AS edges_removed,
       (SELECT count(*) FROM remaining r WHERE r.src = p.src) AS edges_left
FROM pairs p
