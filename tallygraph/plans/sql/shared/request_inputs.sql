-- Each raw request with its input and its form.
-- DuckDB also reads trailing commas, NaN and Infinity, which strict JSON has only inside strings.
SELECT seq, sent_at, input,
       CASE json_type(input) WHEN 'OBJECT' THEN 'single' WHEN 'ARRAY' THEN 'list' ELSE 'malformed' END AS form
FROM (
    SELECT seq, sent_at,
           CASE WHEN json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'),
               '(?i),\s*[\]}]|nan|inf')
                THEN body END AS strict_body,
           list_reverse(json_extract(strict_body, '$.*'))[list_position(list_reverse(json_keys(strict_body)),
               'input')] AS input
    FROM invoice_requests
)
