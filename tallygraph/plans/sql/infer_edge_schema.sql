-- uses: typed_nodes
WITH typed_edges AS (
    SELECT edge_type, s.node_type AS src_type, d.node_type AS dst_type, try_cast(e.props AS JSON) AS object
    FROM raw_edges e JOIN typed_nodes s ON s.node_id = e.src JOIN typed_nodes d ON d.node_id = e.dst
), properties AS (
    SELECT *, json_type(list_reverse(json_extract(object, '$.*'))[list_position(list_reverse(json_keys(object)),
               property)]) AS type,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
               ELSE lower(type) END AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS property FROM typed_edges)
    WHERE kind <> 'null'
)
SELECT edge_type, src_type, dst_type, property, edge_count, count(kind) AS present_count,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
FROM (SELECT edge_type, src_type, dst_type, count(*) AS edge_count FROM typed_edges GROUP BY ALL)
LEFT JOIN properties USING (edge_type, src_type, dst_type)
GROUP BY ALL
