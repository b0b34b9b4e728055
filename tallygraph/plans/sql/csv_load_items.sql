-- uses: csv_rows
SELECT export_id, line_no, invoice_id, id, price, quantity FROM csv_rows WHERE file_name = 'invoice-items.csv'
