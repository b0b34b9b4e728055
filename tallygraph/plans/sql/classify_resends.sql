-- uses: checked_documents
SELECT seq, c.id, row_number() OVER sends AS send_no, lag(seq) OVER sends AS previous_seq,
       CASE WHEN content IS NOT DISTINCT FROM lag(content) OVER sends THEN 'exact'
            WHEN NOT valid THEN 'invalid'
            WHEN NOT lag(valid) OVER sends THEN 'corrected'
            ELSE 'changed' END AS kind
FROM checked_documents c
JOIN (SELECT seq, struct_pack(issued, pos, items) AS content FROM invoice_documents) USING (seq)
WHERE c.id IS NOT NULL
WINDOW sends AS (PARTITION BY c.id ORDER BY seq)
QUALIFY send_no > 1
