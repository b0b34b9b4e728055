-- uses: links
SELECT id, issued, pos FROM links WHERE quantity > 2 GROUP BY ALL HAVING count(*) = 1
