-- uses: judged_documents
SELECT seq, id, rule, CASE rule WHEN 'repeated' THEN first_seq END AS first_seq
FROM judged_documents
WHERE rule IN ('stored', 'repeated')
