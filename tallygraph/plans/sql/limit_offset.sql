SELECT uid, item_id, price, total, row_number() OVER (ORDER BY price DESC, total NULLS LAST, uid) AS row_no
FROM item_nodes
QUALIFY row_no BETWEEN 201 AND 300
