-- uses: csv_records
-- Each field of a well laid out record, with the rule that it breaks, if any.
SELECT export_id, file_name, line_no, column_name, raw_value, text,
       CASE WHEN raw_value IS NULL OR column_name = 'pos' THEN NULL
            WHEN column_name = 'issue_date' THEN
                CASE WHEN NOT regexp_full_match(text, '\d{4}-\d\d-\d\d') OR text < '0001'
                    OR try_cast(text AS DATE) IS NULL
                     THEN 'bad_text' END
            WHEN column_name IN ('id', 'invoice_id') THEN
                CASE WHEN NOT regexp_full_match(text, '[+-]?\d+') THEN 'bad_text'
                     WHEN try_cast(text AS BIGINT) IS NULL THEN 'overflow' END
            WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_text'
            WHEN NOT coalesce(isfinite(try_cast(text AS DOUBLE)), false) THEN 'overflow'
            WHEN column_name = 'quantity' AND abs(try_cast(text AS DOUBLE)) >= 99999999.995 THEN 'overflow'
       END AS rule
FROM (
    SELECT *, CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END AS raw_value,
           trim(raw_value, ' ') AS text
    FROM (SELECT *, unnest(names) AS column_name, unnest(fields) AS field FROM csv_records WHERE laid_out)
)
