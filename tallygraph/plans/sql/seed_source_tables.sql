-- uses: csv_rows
WITH good AS (
    SELECT export_id, file_name, line_no, true AS good
    FROM csv_rows r
    WHERE id IS NOT NULL AND (invoice_id IS NULL OR EXISTS (
        SELECT 1 FROM csv_rows i
        WHERE i.file_name = 'invoices.csv' AND i.export_id = r.export_id AND i.id = r.invoice_id))
    QUALIFY line_no = min(line_no) OVER (PARTITION BY export_id, file_name, id)
), files AS (
    SELECT export_id, file_name, count(good) AS records, min(line_no) FILTER (line_no > 1 AND good IS NULL) AS first_bad
    FROM csv_lines LEFT JOIN good USING (export_id, file_name, line_no)
    WHERE file_name IN ('invoices.csv', 'invoice-items.csv')
    GROUP BY ALL
), stopped AS (
    SELECT export_id, 'invoice-items.csv' AS file_name, true AS skipped FROM files
    WHERE file_name = 'invoices.csv' AND first_bad > 0
)
SELECT export_id, file_name,
       CASE WHEN skipped THEN 'skipped' WHEN first_bad > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE status WHEN 'loaded' THEN records ELSE 0 END AS rows_loaded,
       CASE status WHEN 'failed' THEN first_bad END AS failed_line
FROM files LEFT JOIN stopped USING (export_id, file_name)
