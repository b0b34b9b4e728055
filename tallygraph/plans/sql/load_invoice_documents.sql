-- uses: judged_documents
SELECT seq, id,
       CASE WHEN seq = stop THEN 'failed' WHEN seq > stop THEN 'unattempted' ELSE 'loaded' END AS status,
       CASE status WHEN 'loaded' THEN day END AS issued,
       CASE status WHEN 'loaded' THEN entry_count ELSE 0 END AS items_stored
FROM (SELECT *, min(seq) FILTER (rule IS NOT NULL) OVER () AS stop FROM judged_documents)
