-- uses: links
SELECT id, row_number() OVER (PARTITION BY id ORDER BY price DESC, uid) AS row_no, uid, item_id, price, quantity
FROM links
QUALIFY row_no <= 3
