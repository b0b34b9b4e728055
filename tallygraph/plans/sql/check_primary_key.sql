-- uses: csv_fields
SELECT export_id, file_name, line_no, id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS rule,
       nullif(count(id) OVER (PARTITION BY file_name, id), 0) AS copies
FROM (SELECT *, try_cast(text AS BIGINT) AS id FROM csv_fields WHERE column_name = 'id' AND rule IS NULL)
QUALIFY copies IS DISTINCT FROM 1
