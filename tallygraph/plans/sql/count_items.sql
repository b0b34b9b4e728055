SELECT count(*) AS item_count FROM item_nodes WHERE price > 0
