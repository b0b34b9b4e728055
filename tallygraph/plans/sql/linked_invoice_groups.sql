-- uses: links
WITH RECURSIVE ties AS (
    SELECT DISTINCT a.id AS here, b.id AS there FROM links a JOIN links b ON a.uid = b.uid AND a.id <> b.id
), reach AS (
    SELECT id, id AS reached FROM invoice_nodes
    UNION
    SELECT id, there FROM reach JOIN ties ON here = reached
)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
