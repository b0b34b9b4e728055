SELECT * REPLACE (NULL::DOUBLE AS total) FROM item_nodes t WHERE t.total IS NOT NULL
