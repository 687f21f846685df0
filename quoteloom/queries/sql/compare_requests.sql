-- uses: requested_codes, latest_recommendations
SELECT request_id, coalesce(item_no, 0) AS item_no, code,
       if(count(r.asset) OVER (PARTITION BY request_id) > 0, 'ok', 'error') AS request_status,
       if(code IS NULL, 'missing_assets', error_code) AS error_code,
       CASE WHEN r.asset IS NOT NULL THEN row_number() OVER (
           PARTITION BY request_id, r.asset IS NULL ORDER BY rank_position, q.item_no
       ) END::INT AS comparison_order,
       r.asset, ticker, reference_date, rank_position, score, eligibility_status,
       return_90d, volatility_30d, drawdown_252d, rank_delta_7d, rank_delta_30d,
       momentum_bucket, risk_bucket, primary_signal, secondary_signal
FROM (SELECT DISTINCT request_id FROM asset_requests WHERE tool = 'compare')
LEFT JOIN requested_codes q USING (request_id)
LEFT JOIN latest_recommendations r ON r.asset = q.asset
