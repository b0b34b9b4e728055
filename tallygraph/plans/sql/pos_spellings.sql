WITH spellings AS (
    SELECT pos, nfc_normalize(lower(regexp_replace(pos, '[ \t\r\n]', '', 'g'))) AS loose, count(*) AS invoice_count
    FROM invoices
    GROUP BY pos
)
SELECT pos, first(pos) OVER alike AS usual_pos, invoice_count
FROM spellings
WINDOW alike AS (PARTITION BY loose ORDER BY invoice_count DESC, length(pos), pos)
QUALIFY pos <> usual_pos
