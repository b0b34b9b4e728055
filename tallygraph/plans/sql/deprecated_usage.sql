SELECT 'stored' AS place, count(*) AS rows_seen, count(total) AS rows_using FROM item_nodes
UNION ALL
SELECT 'create', count(DISTINCT seq), count(DISTINCT seq) FILTER (total IS NOT NULL) FROM item_changes
WHERE op = 'create'
UNION ALL
SELECT 'update', count(DISTINCT seq),
       count(DISTINCT seq) FILTER (total IS NOT NULL AND list_contains(set_fields, 'total'))
FROM item_changes WHERE op = 'update'
