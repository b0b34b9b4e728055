-- uses: checked_documents
SELECT day AS issued, pos, count(*) AS documents, count(DISTINCT id) AS invoice_count,
       count(*) FILTER (sent_at::DATE - day > 7) AS late_documents
FROM checked_documents
WHERE id IS NOT NULL AND day IS NOT NULL
GROUP BY day, pos
