WITH loosened AS (
    SELECT id, nfc_normalize(lower(regexp_replace(id, '[ \t\r\n]', '', 'g'))) AS loose FROM invoice_nodes
)
SELECT id, first(id) OVER (PARTITION BY regexp_replace(loose, '^0+(\d)', '\1') ORDER BY length(id), id) AS looks_like
FROM loosened
QUALIFY id <> looks_like
