-- uses: node_properties
WITH labelled AS (
    SELECT node_id, node_type, count(*) OVER (PARTITION BY node_type) AS node_count FROM typed_nodes
    WHERE list_count(labels) > 0
), ends AS (
    SELECT edge_type, s.node_type AS src_type, d.node_type AS dst_type
    FROM raw_edges JOIN labelled s ON s.node_id = src JOIN labelled d ON d.node_id = dst
)
SELECT node_type, 'property' AS field_kind, property AS field_name,
       CASE count(DISTINCT kind) WHEN 1 THEN min(kind) ELSE 'mixed' END AS field_type, count(*) = node_count AS required
FROM node_properties JOIN labelled USING (node_id, node_type)
GROUP BY node_type, property, node_count
UNION SELECT src_type, 'out', edge_type, dst_type, false FROM ends
UNION SELECT dst_type, 'in', edge_type, src_type, false FROM ends
