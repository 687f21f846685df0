-- uses: current_features
WITH wanted_periods AS (SELECT asset, 365 AS window_days FROM current_features)
SELECT p.* EXCLUDE (window_days), return_30d, return_90d, return_252d, volatility_30d,
       drawdown_252d, COLUMNS('^distance_to_|^price_vs_|_bucket$')
FROM ({{period_figures}}) p JOIN current_features USING (asset)
