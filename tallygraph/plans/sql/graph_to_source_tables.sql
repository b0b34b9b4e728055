-- uses: edges
WITH linked AS (
    SELECT uid, min(id) AS invoice, count(DISTINCT id) AS invoices FROM edges GROUP BY uid
), nodes AS (
    SELECT 'Invoice' AS node_type, id AS node_key, 'written' AS status, id AS own, issued AS issue_date, pos
    FROM invoice_nodes
    UNION ALL BY NAME
    SELECT 'InvoiceItem' AS node_type, uid AS node_key, item_id AS own, invoice, price,
           try_cast(quantity::VARCHAR AS DECIMAL(10, 2)) AS rounded,
           CASE WHEN invoices > 1 THEN 'many_invoices' WHEN rounded IS NULL THEN 'overflow' ELSE 'written' END AS status
    FROM item_nodes LEFT JOIN linked USING (uid)
), claimed AS (
    SELECT *, CASE WHEN regexp_full_match(own, '[1-9][0-9]{0,17}')
                    AND node_key = min(node_key) OVER (PARTITION BY node_type, own) THEN own::BIGINT END AS kept
    FROM nodes
    WHERE status = 'written'
), numbered AS (
    SELECT *, coalesce(kept, coalesce(max(kept) OVER (PARTITION BY node_type), 0)
                             + row_number() OVER (PARTITION BY node_type, kept ORDER BY node_key)) AS id
    FROM claimed
)
SELECT node_type, node_key, n.status, w.id, w.issue_date, w.pos, p.id AS invoice_id, w.price, w.rounded AS quantity
FROM nodes n
LEFT JOIN numbered w USING (node_type, node_key)
LEFT JOIN (SELECT node_key AS invoice, id FROM numbered WHERE node_type = 'Invoice') p ON p.invoice = w.invoice
