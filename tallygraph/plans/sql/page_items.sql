-- uses: links
SELECT id, row_number() OVER (PARTITION BY id ORDER BY total DESC NULLS FIRST, uid) AS row_no, uid, total,
       count(*) OVER (PARTITION BY id) AS total_count, total_count > 8 AS has_next
FROM links
QUALIFY row_no BETWEEN 5 AND 8
