-- uses: asset_features, ranking_snapshot
SELECT reference_date,
       count(*) FILTER (eligibility_status = 'eligible') AS eligible_asset_count,
       count(*) FILTER (ranking_bucket = 'top_3') AS top_3_count,
       count(*) FILTER (ranking_bucket = 'top_5') AS top_5_count,
       count(*) FILTER (ranking_bucket = 'middle') AS middle_count,
       count(*) FILTER (ranking_bucket = 'tail') AS tail_count,
       avg(return_90d) AS avg_return_90d, quantile_cont(return_90d, 0.5) AS median_return_90d,
       avg(volatility_30d) AS avg_volatility_30d,
       quantile_cont(volatility_30d, 0.5) AS median_volatility_30d,
       count(*) FILTER (trend_ratio > 1) AS positive_trend_count,
       count(*) FILTER (price_vs_52w_high >= -0.05) AS near_52w_high_count,
       count(*) FILTER (price_vs_52w_low <= 0.05) AS near_52w_low_count
FROM ranking_snapshot JOIN asset_features USING (reference_date, asset)
GROUP BY ALL
