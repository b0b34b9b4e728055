-- uses: csv_fields
SELECT export_id, file_name, line_no, column_name, raw_value, rule FROM csv_fields WHERE rule IS NOT NULL
UNION ALL
SELECT export_id, file_name, line_no, '*', line_text, 'layout' FROM csv_records WHERE NOT laid_out
