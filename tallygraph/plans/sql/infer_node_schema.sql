-- uses: node_properties
SELECT node_type, property, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds, count(*) AS present_count,
       node_count,
       count(*) = node_count AS mandatory
FROM node_properties
JOIN (SELECT node_type, count(*) AS node_count FROM typed_nodes GROUP BY node_type) USING (node_type)
GROUP BY node_type, property, node_count
