-- uses: request_outcomes
SELECT * FROM request_outcomes
