-- uses: links
SELECT uid, item_id, price,
       CASE WHEN uid IN (SELECT uid FROM links WHERE pos = 'WEB-0001' AND issued < DATE '2026-01-01')
            THEN 'invoice' ELSE 'invoice_not' END AS filter_name
FROM item_nodes
