SELECT 'pos_starts' AS filter_name, id AS node_key FROM invoice_nodes WHERE starts_with(pos, 'WEB-')
UNION ALL SELECT 'pos_not_starts', id FROM invoice_nodes WHERE NOT starts_with(pos, 'WEB-')
UNION ALL SELECT 'pos_ends', id FROM invoice_nodes WHERE ends_with(pos, '02')
UNION ALL SELECT 'pos_contains', id FROM invoice_nodes WHERE contains(pos, '%_')
UNION ALL SELECT 'pos_not_contains', id FROM invoice_nodes WHERE NOT contains(pos, '-')
UNION ALL SELECT 'id_not_ends', id FROM invoice_nodes WHERE NOT ends_with(id, '7')
UNION ALL SELECT 'item_id_starts', uid FROM item_nodes WHERE starts_with(item_id, 'L-')
