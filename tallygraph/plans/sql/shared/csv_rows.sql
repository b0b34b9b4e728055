-- uses: csv_fields
-- The typed values of each record that has no fault.
SELECT export_id, file_name, line_no,
       try_cast(any_value(text) FILTER (column_name = 'invoice_id') AS BIGINT) AS invoice_id,
       try_cast(any_value(text) FILTER (column_name = 'id') AS BIGINT) AS id,
       try_cast(any_value(text) FILTER (column_name = 'issue_date') AS DATE) AS issue_date,
       any_value(raw_value) FILTER (column_name = 'pos') AS pos,
       try_cast(any_value(text) FILTER (column_name = 'price') AS DOUBLE) AS price,
       try_cast(any_value(text) FILTER (column_name = 'quantity') AS DECIMAL(10, 2)) AS quantity
FROM csv_fields
GROUP BY export_id, file_name, line_no
HAVING count(rule) = 0
