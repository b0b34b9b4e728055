WITH requests AS (
    SELECT DISTINCT *,
           coalesce(target_id || item_id || invoice_id IS NOT NULL AND isfinite(price) AND isfinite(quantity)
                                AND isfinite(coalesce(total, 0)), false) AS valid
    FROM item_changes WHERE op = 'create'
), targets AS (
    SELECT id, issued, pos, NULL::BIGINT AS created_by FROM invoice_nodes
    UNION ALL
    SELECT target_id, on_create.issued, on_create.pos, seq FROM requests
    WHERE valid AND on_create IS NOT NULL AND target_id NOT IN (SELECT id FROM invoice_nodes)
    QUALIFY seq = min(seq) OVER (PARTITION BY target_id)
), generation AS (
    WITH used (n) AS (SELECT 0 UNION SELECT try_cast(regexp_extract(uid, '^g([1-9]\d*):', 1) AS INT) FROM item_nodes)
    SELECT min(n) FROM (SELECT n + 1 AS n FROM used EXCEPT FROM used)
)
SELECT seq, CASE WHEN NOT valid THEN 'invalid' WHEN id IS NULL THEN 'no_invoice'
           WHEN created_by = seq THEN 'with_invoice'
                 ELSE 'linked' END AS status,
       target_id, CASE WHEN id IS NOT NULL THEN 'g' || (FROM generation) || ':' || seq END AS uid,
       CASE WHEN id IS NOT NULL THEN price END AS price, CASE WHEN id IS NOT NULL THEN edge_date END AS edge_date,
       issued, pos
FROM requests
LEFT JOIN targets ON valid AND id = target_id AND coalesce(created_by <= seq, true)
