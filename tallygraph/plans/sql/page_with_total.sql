SELECT id, issued, pos, row_number() OVER (ORDER BY issued DESC NULLS FIRST, id) AS row_no,
       count(*) OVER () AS total_count, true AS has_previous, total_count > 150 AS has_next
FROM invoice_nodes
WHERE pos IS NOT NULL
QUALIFY row_no BETWEEN 101 AND 150
