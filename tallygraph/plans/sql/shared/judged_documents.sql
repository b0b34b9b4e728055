-- uses: checked_documents
-- Each waiting document with the rule that refuses it, if any.
SELECT *,
       min(seq) FILTER (valid) OVER (PARTITION BY id) AS first_seq,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN id IN (SELECT id FROM invoice_nodes) THEN 'stored'
            WHEN seq > first_seq THEN 'repeated' END AS rule
FROM checked_documents
