-- uses: requested_codes, latest_recommendations
SELECT request_id, code, if(error_code IS NULL, 'ok', 'error') AS status, error_code, r.*
FROM requested_codes q LEFT JOIN latest_recommendations r ON r.asset = q.asset
WHERE tool = 'snapshot'
