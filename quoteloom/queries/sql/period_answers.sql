-- The history and drop requests, each with the figures of its period.
-- uses: requested_codes, asset_features
WITH asked AS (
    SELECT request_id, tool, threshold_pct, code,
           if(requested_codes.error_code IS NULL, code, NULL) AS asset,
           coalesce(
               error_code,
               if(code IN (SELECT asset FROM asset_features), NULL, 'asset_without_history')
           ) AS error_code,
           greatest(coalesce(window_days, if(tool = 'drop', 30, 365)), 1) AS window_days
    FROM requested_codes
    WHERE tool IN ('history', 'drop')
), wanted_periods AS (
    SELECT DISTINCT asset, window_days FROM asked
)
SELECT * EXCLUDE (asset), if(error_code IS NULL, 'ok', 'error') AS status
FROM asked LEFT JOIN ({{period_figures}}) USING (asset, window_days)
