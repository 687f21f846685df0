-- uses: asset_features
SELECT * EXCLUDE (daily_return, trend_ratio, sharpe_like_90d, data_points_252d, feature_status)
FROM asset_features
