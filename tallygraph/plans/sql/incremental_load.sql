-- uses: judged_documents
SELECT id, seq, day AS issued, pos, entry_count AS item_count FROM judged_documents WHERE rule IS NULL
