SELECT id, issued, pos
FROM invoice_nodes
WHERE NOT (starts_with(pos, 'WEB-') OR issued < DATE '2025-04-01')
   OR (starts_with(id, 'W-') AND NOT (pos = 'WEB-0001' AND issued > DATE '2025-12-31'))
