SELECT id, issued, pos, CASE WHEN id IN (SELECT id FROM invoice_nodes) THEN 'updated' ELSE 'inserted' END AS action
FROM invoice_changes
WHERE op = 'upsert' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
