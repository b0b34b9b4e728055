SELECT c_custkey::VARCHAR AS id, c_name AS name, CASE WHEN valid THEN 'loaded' ELSE 'quarantined' END AS status,
       CASE WHEN valid THEN order_count ELSE 0 END AS orders_stored, CASE WHEN valid THEN latest END AS last_placed
FROM (
    SELECT c_custkey, c_name, count(*) AS order_count, max(o_orderdate)::DATE AS latest,
           c_name IS NOT NULL AND bool_and(coalesce(isfinite(o_totalprice), false) AND o_orderdate IS NOT NULL) AS valid
    FROM customer JOIN orders ON o_custkey = c_custkey
    GROUP BY c_custkey, c_name
)
