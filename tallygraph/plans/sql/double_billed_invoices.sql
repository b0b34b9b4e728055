-- uses: source_documents
WITH contents AS (
    SELECT invoice_id AS seq, list_sort(list((price, quantity))) AS items FROM invoice_items GROUP BY invoice_id
)
SELECT seq AS id, min(seq) OVER alike AS first_id, count(*) OVER alike AS copies, item_count
FROM source_documents
JOIN contents USING (seq)
WHERE bad_items = 0
WINDOW alike AS (PARTITION BY issued, pos, items)
QUALIFY seq > first_id
