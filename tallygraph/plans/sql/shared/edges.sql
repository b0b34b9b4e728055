-- Each edge between stored nodes, with the columns of both.
SELECT i.*, t.*, b.edge_date
FROM belongs_to b
JOIN item_nodes t ON t.uid = b.src
JOIN invoice_nodes i ON i.id = b.dst
