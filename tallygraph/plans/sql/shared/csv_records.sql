-- Each record line cut into its fields, and whether it has the right layout.
SELECT *,
       CASE file_name WHEN 'invoices.csv' THEN ['id', 'issue_date', 'pos']
           ELSE ['invoice_id', 'id', 'price', 'quantity'] END AS names,
       regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
       len(fields) = len(names) AND array_to_string(fields, ',') = line_text AS laid_out
FROM csv_lines
WHERE line_no > 1 AND file_name IN ('invoices.csv', 'invoice-items.csv')
