-- uses: node_properties
SELECT node_id, CASE kind WHEN 'string' THEN 'string' ELSE 'integer' END AS id_kind, text AS id,
       count(*) OVER (PARTITION BY kind, text) AS holders
FROM node_properties
WHERE role = 'invoice' AND property = 'id' AND is_id
QUALIFY holders > 1
