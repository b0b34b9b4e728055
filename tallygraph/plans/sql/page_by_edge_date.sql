-- uses: edges
SELECT id, row_no, (row_no + 3) // 4 AS page_no, edge_date, uid, price, total_count,
       page_no > 1 AS has_previous, 4 * page_no < total_count AS has_next
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY edge_date DESC NULLS FIRST, price, uid) AS row_no,
           count(*) OVER (PARTITION BY id) AS total_count
    FROM edges
)
