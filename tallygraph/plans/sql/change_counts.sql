-- uses: links
WITH invoices_after AS (
    SELECT id FROM invoice_nodes UNION SELECT id FROM invoice_changes WHERE op = 'upsert' AND id IS NOT NULL
    EXCEPT SELECT id FROM invoice_changes WHERE op = 'delete'
), items_after AS (
    SELECT uid FROM item_nodes EXCEPT SELECT uid FROM item_changes WHERE op = 'delete'
), links_after AS (
    SELECT * FROM (
        SELECT uid, id FROM links UNION SELECT uid, target_id FROM item_changes WHERE op = 'connect'
        EXCEPT SELECT uid, target_id FROM item_changes WHERE op = 'disconnect'
    )
    WHERE uid IN (FROM items_after) AND id IN (FROM invoices_after)
), presence AS (
    SELECT 'Invoice' AS element, b.id AS was, a.id AS now FROM invoice_nodes b FULL JOIN invoices_after a ON a.id = b.id
    UNION ALL SELECT 'InvoiceItem', b.uid, a.uid FROM item_nodes b FULL JOIN items_after a ON a.uid = b.uid
    UNION ALL SELECT 'BELONGS_TO', b.uid, a.uid FROM links b FULL JOIN links_after a ON a.uid = b.uid AND a.id = b.id
)
SELECT element, count(was) AS count_before, count(now) FILTER (was IS NULL) AS created,
       count(was) FILTER (now IS NULL) AS deleted, count(now) AS count_after
FROM unnest(['Invoice', 'InvoiceItem', 'BELONGS_TO']) e (element) LEFT JOIN presence USING (element)
GROUP BY element
