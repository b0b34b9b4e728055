WITH used AS (
    SELECT c.seq, id AS old_id, c.new_id, i.pos
    FROM invoice_changes c JOIN invoice_nodes i USING (id)
    WHERE op = 'rename'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), judged AS (
    SELECT *, CASE WHEN new_id IS NULL THEN 'no_id'
                   WHEN new_id = old_id THEN 'same'
                   WHEN new_id IN (SELECT id FROM invoice_nodes)
                       OR seq > min(seq) OVER (PARTITION BY new_id) THEN 'taken'
                   ELSE 'renamed' END AS status
    FROM used
)
SELECT old_id, status, CASE status WHEN 'renamed' THEN new_id ELSE old_id END AS id, pos,
       (SELECT count(*) FROM belongs_to WHERE dst = old_id) AS edge_count
FROM judged
