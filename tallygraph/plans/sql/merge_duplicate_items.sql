-- uses: links
WITH members AS (
    SELECT uid, min(uid) OVER copies AS kept_uid, count(*) OVER copies AS group_size
    FROM item_nodes
    WINDOW copies AS (PARTITION BY item_id, invoice_id, price, quantity, total)
)
SELECT uid, kept_uid, group_size, invoice_count
FROM members
JOIN (SELECT kept_uid, count(DISTINCT id) AS invoice_count FROM members LEFT JOIN links USING (uid) GROUP BY kept_uid)
USING (kept_uid)
WHERE uid <> kept_uid
