SELECT *, lag(id) OVER scans AS repeats
FROM invoice_items
WHERE invoice_id IS NOT NULL
WINDOW scans AS (PARTITION BY invoice_id ORDER BY id)
QUALIFY price = lag(price) OVER scans AND quantity = lag(quantity) OVER scans
