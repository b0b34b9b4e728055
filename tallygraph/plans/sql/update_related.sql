-- uses: edges
SELECT uid AS src, id AS dst, CASE WHEN reached THEN issued ELSE edge_date END AS edge_date,
       CASE WHEN bool_or(reached) OVER (PARTITION BY uid) THEN price * 0.9 ELSE price END AS price, reached
FROM (SELECT *, coalesce(pos = 'WEB-0001' AND quantity > 2, false) AS reached FROM edges)
