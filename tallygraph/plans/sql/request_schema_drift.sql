-- uses: request_values
SELECT owner AS level, member, kind, count(*) AS occurrences, min(sent_at)::DATE AS first_day,
       max(sent_at)::DATE AS last_day,
       shape IS NOT NULL AS declared
FROM request_values
WHERE owner IN ('document', 'node') AND kind IS NOT NULL
GROUP BY ALL
