-- uses: links
SELECT uid, id, pos, item_count, leader_no, leader_uid, leader_price
FROM links
JOIN (
    SELECT id, count(*) OVER (PARTITION BY id) AS item_count, uid AS leader_uid, price AS leader_price,
           (row_number() OVER (PARTITION BY id ORDER BY price DESC, uid))::INTEGER AS leader_no
    FROM links
    QUALIFY leader_no <= 2
) USING (id)
