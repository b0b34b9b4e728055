-- uses: request_values
-- Each fault in a raw request, with its path.
SELECT seq, '$' AS path, 'malformed' AS rule FROM request_inputs WHERE form = 'malformed'
UNION ALL
SELECT seq, path,
       CASE WHEN shape IS NULL THEN 'unknown'
            WHEN member IS NOT NULL AND coalesce(kind, 'null') = 'null' THEN CASE WHEN required THEN 'missing' END
            WHEN NOT CASE WHEN shape IN ('documents', 'entries') THEN kind IN ('object', 'array')
                          WHEN shape = 'id' THEN is_id
                          WHEN shape IN ('text', 'date') THEN kind = 'string'
                          WHEN shape = 'number' THEN kind = 'number'
                              AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
                          ELSE kind = 'object' END THEN 'kind'
            WHEN shape = 'date' AND (NOT regexp_full_match(text, '\d{4}-\d\d-\d\d') OR text < '0001'
                OR try_cast(text AS DATE) IS NULL)
                THEN 'date'
       END AS rule
FROM request_values
WHERE rule IS NOT NULL
