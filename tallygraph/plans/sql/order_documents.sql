-- uses: source_documents
SELECT seq, id, row_number() OVER (ORDER BY seq) AS turn FROM source_documents
