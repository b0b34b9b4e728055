-- uses: csv_fields
WITH readable AS (SELECT *, try_cast(text AS BIGINT) AS invoice_id FROM csv_fields
    WHERE rule IS NULL AND text IS NOT NULL)
SELECT export_id, line_no, invoice_id
FROM readable
WHERE column_name = 'invoice_id'
  AND invoice_id NOT IN (SELECT invoice_id FROM readable WHERE file_name = 'invoices.csv' AND column_name = 'id')
