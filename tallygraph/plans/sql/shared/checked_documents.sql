-- Each waiting document with its parsed day, its number of entries and whether it is valid.
SELECT *, id IS NOT NULL AND (issued IS NULL OR day IS NOT NULL) AND good_entries = entry_count AS valid
FROM (
    SELECT seq, sent_at, id, issued, pos,
           CASE WHEN regexp_full_match(issued, '\d{4}-\d\d-\d\d')
               AND issued >= '0001' THEN try_cast(issued AS DATE) END AS day,
           coalesce(len(items."create"), 0) AS entry_count,
           coalesce(len(list_filter(items."create", lambda e:
               e.node.itemId IS NOT NULL AND e.node.invoiceId IS NOT NULL
               AND isfinite(e.node.price) AND isfinite(e.node.quantity))), 0) AS good_entries
    FROM invoice_documents
)
