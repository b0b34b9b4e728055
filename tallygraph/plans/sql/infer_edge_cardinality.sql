-- uses: typed_nodes
WITH views AS (
    SELECT src AS node_id, 'out' AS direction, edge_type, dst AS other_id FROM raw_edges
    UNION SELECT dst, 'in', edge_type, src FROM raw_edges
), degrees AS (
    SELECT n.node_type, direction, edge_type, o.node_type AS other_type, n.node_id, count(*) AS neighbours
    FROM views v JOIN typed_nodes n ON n.node_id = v.node_id JOIN typed_nodes o ON o.node_id = other_id
    GROUP BY ALL
)
SELECT node_type, direction, edge_type, other_type, node_count, count(*) FILTER (neighbours = 1) AS with_one,
       count(*) FILTER (neighbours > 1) AS with_several, max(neighbours) AS most,
       CASE WHEN with_one = node_count THEN 'exactly_one'
            WHEN with_several = 0 THEN 'at_most_one'
            WHEN count(*) = node_count THEN 'at_least_one'
            ELSE 'any' END AS cardinality
FROM degrees
JOIN (SELECT node_type, count(*) AS node_count FROM typed_nodes GROUP BY node_type) USING (node_type)
GROUP BY node_type, direction, edge_type, other_type, node_count
