-- uses: csv_rows
WITH firsts AS (
    SELECT * FROM csv_rows QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY export_id, line_no) = 1
), compared AS (
    SELECT r.export_id, file_name, r.line_no, id, f.export_id AS first_export_id, f.line_no AS first_line_no,
           concat_ws(',',
               CASE WHEN r.issue_date IS DISTINCT FROM f.issue_date THEN 'issue_date' END,
               CASE WHEN r.pos IS DISTINCT FROM f.pos THEN 'pos' END,
               CASE WHEN r.invoice_id IS DISTINCT FROM f.invoice_id THEN 'invoice_id' END,
               CASE WHEN r.price IS DISTINCT FROM f.price THEN 'price' END,
               CASE WHEN r.quantity IS DISTINCT FROM f.quantity THEN 'quantity' END) AS differs_in
    FROM csv_rows r
    JOIN firsts f USING (file_name, id)
)
SELECT * FROM compared WHERE differs_in <> ''
