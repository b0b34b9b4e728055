-- uses: checked_documents
SELECT id, count(*) AS sends, min(seq) AS first_seq, max(seq) AS last_seq, arg_max(entry_count, seq) AS items_blocked
FROM checked_documents
ANTI JOIN invoice_nodes USING (id)
WHERE id IS NOT NULL
GROUP BY id
HAVING NOT bool_or(valid)
