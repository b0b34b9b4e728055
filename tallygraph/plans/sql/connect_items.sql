-- uses: links
WITH pairs AS (
    SELECT uid, target_id AS id, edge_date FROM item_changes
    WHERE op = 'connect' AND uid IN (SELECT uid FROM item_nodes) AND target_id IN (SELECT id FROM invoice_nodes)
    QUALIFY row_number() OVER (PARTITION BY uid, target_id ORDER BY seq DESC) = 1
), afterwards AS (
    SELECT uid, count(*) AS invoice_count FROM (SELECT uid, id FROM pairs UNION SELECT uid, id FROM links) GROUP BY uid
)
SELECT uid AS src, id AS dst, edge_date, CASE WHEN item_id IS NULL THEN 'created' ELSE 'overwritten' END AS action,
       invoice_count
FROM pairs LEFT JOIN links USING (uid, id) JOIN afterwards USING (uid)
