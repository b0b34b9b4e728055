-- uses: request_values
SELECT sent_at::DATE AS sent_day, form AS outcome, count(*) AS requests, coalesce(sum(n), 0)::BIGINT AS documents
FROM request_inputs
LEFT JOIN (SELECT seq, count(*) AS n FROM request_values WHERE shape = 'document' AND kind = 'object' GROUP BY seq)
USING (seq)
GROUP BY ALL
