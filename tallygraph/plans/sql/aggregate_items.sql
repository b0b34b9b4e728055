-- uses: links
SELECT i.id, count(uid) AS item_count, min(price) AS price_min, max(price) AS price_max, avg(price) AS price_avg,
       coalesce(round(sum(price), 6), 0) AS price_sum, coalesce(round(sum(quantity), 6), 0) AS quantity_sum,
       avg(total) AS total_avg, coalesce(round(sum(total), 6), 0) AS total_sum,
       first(item_id ORDER BY length(item_id), item_id) AS shortest_item_id,
       last(item_id ORDER BY length(item_id), item_id) AS longest_item_id
FROM invoice_nodes i
LEFT JOIN links l ON l.id = i.id AND quantity > 0
GROUP BY i.id
