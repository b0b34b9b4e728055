-- uses: links
SELECT 'empty' AS filter_name, id, 0::BIGINT AS item_count FROM invoice_nodes WHERE id NOT IN (SELECT id FROM links)
UNION ALL SELECT 'large', id, count(*) FROM links GROUP BY id HAVING count(*) > 5 AND round(sum(price), 6) > 300
UNION ALL SELECT 'cheap', id, count(*) FROM links GROUP BY id HAVING min(price) > 0 AND max(price) <= 5
UNION ALL SELECT 'bulk', id, count(*) FROM links GROUP BY id HAVING round(avg(quantity), 6) >= 10
UNION ALL SELECT 'short_ids', id, count(*) FROM links GROUP BY id HAVING max(length(item_id)) <= 2
