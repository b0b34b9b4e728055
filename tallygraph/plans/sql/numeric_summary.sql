SELECT filter_name, field_name, count(uid) AS item_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, coalesce(sum(value), 0) AS sum_value
FROM (
    SELECT *, CASE field_name WHEN 'price' THEN price WHEN 'quantity' THEN quantity ELSE total END AS value
    FROM unnest(['all', 'bulk', 'no_total']) f (filter_name)
    CROSS JOIN unnest(['price', 'quantity', 'total']) c (field_name)
    LEFT JOIN item_nodes ON CASE filter_name WHEN 'bulk' THEN quantity >= 24 WHEN 'no_total' THEN total IS NULL
        ELSE true END
)
GROUP BY ALL
