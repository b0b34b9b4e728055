-- uses: node_properties
-- Each property of a raw invoice or item that breaks the schema.
WITH declared (role, property, shape, required) AS (
    VALUES ('invoice', 'id', 'id', true), ('invoice', 'issued', 'date', false), ('invoice', 'pos', 'text', false),
           ('item', 'itemId', 'id', true), ('item', 'invoiceId', 'id', true), ('item', 'price', 'number', true),
           ('item', 'quantity', 'number', true), ('item', 'total', 'number', false)
)
SELECT node_id, property,
       CASE WHEN shape IS NULL THEN 'unknown'
            WHEN kind IS NULL THEN CASE WHEN required THEN 'missing' END
            WHEN NOT CASE shape WHEN 'id' THEN is_id
                                WHEN 'number' THEN kind = 'number'
                                    AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
                                ELSE kind = 'string' END THEN 'kind'
            WHEN shape = 'date' AND (NOT regexp_full_match(text, '\d{4}-\d\d-\d\d') OR text < '0001'
                OR try_cast(text AS DATE) IS NULL)
                THEN 'date'
       END AS rule
FROM (SELECT node_id, d.* FROM typed_nodes JOIN declared d USING (role))
FULL JOIN (SELECT * FROM node_properties WHERE role IS NOT NULL) USING (node_id, property)
WHERE rule IS NOT NULL
