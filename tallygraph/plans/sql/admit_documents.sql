-- uses: judged_documents
SELECT seq, id, CASE WHEN rule IS NULL THEN 'loaded' ELSE 'quarantined' END AS status, rule,
       CASE status WHEN 'loaded' THEN day END AS issued,
       CASE status WHEN 'loaded' THEN entry_count ELSE 0 END AS items_stored
FROM judged_documents
