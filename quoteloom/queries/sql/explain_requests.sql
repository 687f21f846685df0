-- uses: requested_codes, ranking_explanations
SELECT request_id, code, if(error_code IS NULL, 'ok', 'error') AS status, error_code, e.*
FROM requested_codes q LEFT JOIN ranking_explanations e ON e.asset = q.asset
WHERE tool = 'explain'
