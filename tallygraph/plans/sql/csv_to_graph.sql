-- uses: csv_rows
WITH kept AS (
    SELECT * FROM csv_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY export_id, line_no) = 1
)
SELECT t.id::VARCHAR AS item_id, i.id::VARCHAR AS invoice_id, i.issue_date AS issued, i.pos, t.price,
       t.quantity::DOUBLE AS quantity
FROM kept i
JOIN kept t ON i.file_name = 'invoices.csv' AND t.invoice_id = i.id
QUALIFY bool_and(t.price IS NOT NULL AND t.quantity IS NOT NULL) OVER (PARTITION BY i.id)
