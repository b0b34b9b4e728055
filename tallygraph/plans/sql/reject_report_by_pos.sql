-- uses: source_documents
SELECT pos, date_trunc('month', issued)::DATE AS month_start, count(*) AS documents,
       count(*) FILTER (bad_items > 0) AS rejected, count(*) FILTER (bad_prices > 0) AS bad_price,
       count(*) FILTER (bad_quantities > 0) AS bad_quantity,
       (sum(item_count) FILTER (bad_items > 0))::BIGINT AS items_blocked
FROM source_documents
GROUP BY ALL
HAVING rejected > 0
