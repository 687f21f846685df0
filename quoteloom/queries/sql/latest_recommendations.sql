-- uses: asset_features, ranking_snapshot
SELECT r.* EXCLUDE (score_version, has_complete_features),
       f.* EXCLUDE (reference_date, asset)
FROM (FROM ranking_snapshot QUALIFY reference_date = max(reference_date) OVER ()) r
JOIN (
    SELECT reference_date, asset, return_90d, volatility_30d, drawdown_252d, trend_ratio,
           COLUMNS('^distance_to_|^price_vs_|_bucket$')
    FROM asset_features
) f USING (reference_date, asset)
