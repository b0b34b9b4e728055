-- uses: request_faults
SELECT seq, path, rule FROM request_faults
