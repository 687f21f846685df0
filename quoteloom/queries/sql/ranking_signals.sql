-- uses: asset_features
SELECT reference_date, asset,
       CASE WHEN trend_ratio >= 1.02 AND return_90d >= 0.05 THEN 'trend_strength'
            WHEN sharpe_like_90d >= 1 THEN 'risk_adjusted_quality'
            WHEN price_vs_52w_high <= -0.15 AND return_30d > 0 THEN 'recovery_setup'
            ELSE 'balanced_setup' END AS primary_signal,
       CASE WHEN risk_bucket = 'low' THEN 'risk_control'
            WHEN distance_to_ma20 > 0 AND distance_to_ma90 > 0 THEN 'price_above_moving_averages'
            WHEN drawdown_252d <= -0.20 THEN 'deep_drawdown'
            ELSE 'watchlist' END AS secondary_signal
FROM asset_features
