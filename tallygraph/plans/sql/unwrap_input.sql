-- uses: request_values
SELECT seq, doc_no, form = 'list' AS from_list,
       any_value(text) FILTER (owner = 'document' AND member = 'id' AND is_id) AS id,
       any_value(text) FILTER (owner = 'document' AND member = 'pos' AND kind = 'string') AS pos,
       count(*) FILTER (shape = 'entry') AS entry_count
FROM request_values
GROUP BY seq, doc_no, form
HAVING bool_or(shape = 'document' AND kind = 'object')
