-- uses: request_faults
-- What becomes of each raw request when they are taken one by one.
WITH RECURSIVE valid AS (
    SELECT seq, coalesce(list(text) FILTER (owner = 'document' AND member = 'id'), []) AS ids,
           count(*) FILTER (shape = 'entry') AS entries
    FROM request_values
    WHERE seq NOT IN (SELECT seq FROM request_faults)
    GROUP BY seq
), claims AS (
    SELECT seq, unnest(ids) AS id FROM valid
), blocked AS (
    SELECT seq FROM claims GROUP BY seq, id HAVING count(*) > 1 OR id IN (SELECT id FROM invoice_nodes)
), rivals AS (
    SELECT seq, list(id) AS ids, row_number() OVER (ORDER BY seq) AS turn
    FROM (SELECT * FROM claims WHERE seq NOT IN (FROM blocked) QUALIFY count(*) OVER (PARTITION BY id) > 1)
    GROUP BY seq
), one_by_one AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS seq, false AS lost, []::VARCHAR[] AS taken
    UNION ALL
    SELECT r.turn, r.seq, list_has_any(taken, ids), CASE WHEN list_has_any(taken, ids) THEN taken ELSE taken || ids END
    FROM one_by_one o JOIN rivals r ON r.turn = o.turn + 1
), judged AS (
    SELECT seq, ids, entries,
           CASE WHEN ids IS NULL THEN 'invalid'
                WHEN seq IN (FROM blocked) OR seq IN (SELECT seq FROM one_by_one WHERE lost) THEN 'duplicate'
                ELSE 'created' END AS status
    FROM invoice_requests LEFT JOIN valid USING (seq)
)
SELECT seq, status, CASE status WHEN 'created' THEN len(ids) ELSE 0 END AS invoices_created,
       CASE status WHEN 'created' THEN entries ELSE 0 END AS items_created
FROM judged
