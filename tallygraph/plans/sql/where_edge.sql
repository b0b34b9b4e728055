-- uses: edges
WITH tallies AS (
    SELECT id, count(*) FILTER (edge_date >= DATE '2025-06-01' AND price > 20) AS matches,
           count(*) FILTER (edge_date < DATE '2025-06-01' OR price <= 20) AS failures
    FROM invoice_nodes LEFT JOIN edges USING (id)
    GROUP BY id
)
SELECT id, 'some' AS quantifier FROM tallies WHERE matches > 0
UNION ALL SELECT id, 'none' FROM tallies WHERE matches = 0
UNION ALL SELECT id, 'single' FROM tallies WHERE matches = 1
UNION ALL SELECT id, 'all' FROM tallies WHERE matches > 0 AND failures = 0
