-- uses: links
WITH page AS (
    SELECT id, row_number() OVER (ORDER BY issued DESC NULLS FIRST, id) AS invoice_no, count(*) OVER () AS match_count
    FROM invoice_nodes
    WHERE starts_with(pos, 'WEB-') AND id IN (SELECT id FROM links WHERE price > 20)
    QUALIFY invoice_no <= 50
)
SELECT id, issued, pos, invoice_no, match_count, false AS has_previous, match_count > 50 AS has_next,
       count(*) OVER (PARTITION BY id) AS item_count,
       row_number() OVER (PARTITION BY id ORDER BY price DESC, uid) AS item_no, uid, price, quantity
FROM page
JOIN links USING (id)
QUALIFY item_no <= 3
