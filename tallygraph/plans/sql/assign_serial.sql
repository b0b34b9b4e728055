-- uses: csv_fields
WITH ids AS (SELECT * FROM csv_fields WHERE file_name = 'invoice-items.csv' AND column_name = 'id' AND rule IS NULL)
SELECT export_id, line_no,
       (SELECT coalesce(max(try_cast(text AS BIGINT)), 0)
           FROM ids) + row_number() OVER (ORDER BY export_id, line_no) AS id
FROM ids
WHERE text IS NULL
