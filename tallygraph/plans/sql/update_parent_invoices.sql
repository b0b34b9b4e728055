-- uses: edges
SELECT uid AS src, id AS dst, CASE WHEN reached THEN issued ELSE e.edge_date END AS edge_date,
       CASE WHEN bool_or(reached) OVER (PARTITION BY id) THEN 'RETURNS' ELSE e.pos END AS pos, reached
FROM (SELECT *, quantity < 0 AND coalesce(edge_date < DATE '2026-01-01', true) AS reached FROM edges) e
