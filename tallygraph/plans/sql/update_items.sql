WITH steps AS (
    SELECT uid, NULL::BIGINT AS seq, price, quantity, total, ['price', 'quantity', 'total'] AS named FROM item_nodes
    UNION
    SELECT uid, seq, price, quantity, total, coalesce(set_fields, []) FROM item_changes
    WHERE op = 'update' AND uid IN (SELECT uid FROM item_nodes)
), checked AS (
    SELECT *, (NOT list_contains(named, 'price') OR coalesce(isfinite(price), false))
          AND (NOT list_contains(named, 'quantity') OR coalesce(isfinite(quantity), false))
          AND (NOT list_contains(named, 'total') OR coalesce(isfinite(total), true)) AS ok
    FROM steps
)
SELECT uid, last(price ORDER BY seq NULLS FIRST) FILTER (ok AND list_contains(named, 'price')) AS price,
       last(quantity ORDER BY seq NULLS FIRST) FILTER (ok AND list_contains(named, 'quantity')) AS quantity,
       last(total ORDER BY seq NULLS FIRST) FILTER (ok AND list_contains(named, 'total')) AS total,
       count(seq) FILTER (ok) AS applied, count(seq) FILTER (NOT ok) AS refused
FROM checked
GROUP BY uid
HAVING count(seq) > 0
