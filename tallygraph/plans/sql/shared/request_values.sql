-- uses: request_inputs
-- Every value in a request down to the declared leaves, with the shape that the schema expects there.
WITH RECURSIVE declared (owner, member, shape, required) AS (
    VALUES ('document', 'id', 'id', true), ('document', 'issued', 'date', false), ('document', 'pos', 'text', false),
           ('document', 'items', 'items', false), ('items', 'create', 'entries', false),
           ('entry', 'node', 'node', true), ('entry', 'edge', 'edge', false), ('edge', 'date', 'date', false),
           ('node', 'itemId', 'id', true), ('node', 'invoiceId', 'id', true), ('node', 'price', 'number', true),
           ('node', 'quantity', 'number', true), ('node', 'total', 'number', false)
), walk AS (
    SELECT seq, sent_at, form, 'input' AS path, NULL::INTEGER AS doc_no, NULL::VARCHAR AS owner,
           NULL::VARCHAR AS member,
           'documents' AS shape, false AS required, input AS value
    FROM request_inputs
    WHERE form <> 'malformed'
    UNION ALL (
        SELECT seq, sent_at, form, path || '[' || (n - 1) || ']', coalesce(doc_no, n), shape, NULL,
               CASE shape WHEN 'documents' THEN 'document' ELSE 'entry' END, false, element
        FROM walk, unnest(CASE json_type(value) WHEN 'OBJECT' THEN [value] ELSE json_extract(value, '$[*]') END)
             WITH ORDINALITY e (element, n)
        WHERE shape IN ('documents', 'entries')
        UNION ALL
        SELECT seq, sent_at, form, path || '.' || name, doc_no, w.shape, name, d.shape, d.required,
               list_reverse(json_extract(value, '$.*'))[list_position(list_reverse(json_keys(value)), name)]
        FROM (
            SELECT walk.*, unnest(list_distinct(json_keys(value) || expected)) AS name
            FROM walk JOIN (SELECT owner AS shape, list(member) AS expected FROM declared GROUP BY owner) USING (shape)
            WHERE json_type(value) = 'OBJECT'
        ) w
        LEFT JOIN declared d ON d.owner = w.shape AND d.member = w.name
    )
)
SELECT *, value ->> '$' AS text,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(value)) END AS kind,
       kind = 'string' OR regexp_full_match(value::VARCHAR, '-?\d+') AS is_id
FROM walk
