-- uses: csv_rows
SELECT export_id, line_no, id, issue_date, pos FROM csv_rows WHERE file_name = 'invoices.csv'
