SELECT id AS seq, id::VARCHAR AS id, strftime(issue_date, '%Y-%m-%d') AS issued, pos FROM invoices
