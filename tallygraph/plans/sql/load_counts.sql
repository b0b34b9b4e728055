-- uses: source_documents
WITH kinds (run_kind) AS (VALUES ('first_run'), ('rerun'), ('quarantine')),
tried AS (
    SELECT run_kind, seq, bad_items > 0 OR (run_kind <> 'first_run' AND id IN (SELECT id FROM invoice_nodes)) AS refused
    FROM kinds, source_documents
), reached AS (
    SELECT *, run_kind = 'quarantine'
               OR coalesce(seq <= min(seq) FILTER (refused) OVER (PARTITION BY run_kind), true) AS attempted
    FROM tried
)
SELECT run_kind, count(seq) AS extracted, count(seq) FILTER (attempted AND NOT refused) AS processed,
       count(seq) FILTER (attempted AND refused) AS failed, count(seq) FILTER (NOT attempted) AS unattempted
FROM kinds LEFT JOIN reached USING (run_kind)
GROUP BY run_kind
