-- uses: typed_nodes
-- Each non-null property of a raw node, with its kind. Of repeated members the last counts.
SELECT node_id, node_type, role, property, value ->> '$' AS text,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(value)) END AS kind,
       kind = 'string' OR regexp_full_match(value::VARCHAR, '-?\d+') AS is_id
FROM (
    SELECT *, list_reverse(json_extract(object, '$.*'))[list_position(list_reverse(json_keys(object)),
               property)] AS value
    FROM (SELECT *, try_cast(props AS JSON) AS object, unnest(list_distinct(json_keys(object))) AS property
        FROM typed_nodes)
)
WHERE kind <> 'null'
