-- uses: edges
WITH tallies AS (
    SELECT uid, count(id) AS edge_count, count(DISTINCT id) AS invoices,
           count(*) FILTER (edge_date >= DATE '2025-06-01' AND starts_with(pos, 'WEB-')) AS matches,
           count(*) FILTER (edge_date < DATE '2025-06-01' OR NOT starts_with(pos, 'WEB-')) AS failures,
           max(length(pos)) AS pos_length, max(edge_date) AS last_linked
    FROM item_nodes LEFT JOIN edges USING (uid)
    GROUP BY uid
)
SELECT uid, 'some' AS filter_name, edge_count FROM tallies WHERE matches > 0
UNION ALL SELECT uid, 'none', edge_count FROM tallies WHERE matches = 0
UNION ALL SELECT uid, 'single', edge_count FROM tallies WHERE matches = 1
UNION ALL SELECT uid, 'all', edge_count FROM tallies WHERE matches > 0 AND failures = 0
UNION ALL SELECT uid, 'shared', edge_count FROM tallies WHERE invoices > 1
UNION ALL SELECT uid, 'long_pos', edge_count FROM tallies WHERE pos_length > 8
UNION ALL SELECT uid, 'old_links', edge_count FROM tallies WHERE last_linked < DATE '2025-04-01'
