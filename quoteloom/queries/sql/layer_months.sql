-- The Silver and Gold tables by month.
-- uses: prices_clean, asset_daily_status, asset_features, ranking_snapshot
SELECT table_name, strftime(date, '%Y-%m') AS period, count(*) AS row_count,
       count(DISTINCT asset) AS asset_count, min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (flag) AS flagged_rows
FROM (
    SELECT 'prices_clean' AS table_name, asset, date, is_volume_missing AS flag FROM prices_clean
    UNION ALL
    SELECT 'asset_daily_status', asset, date, is_feature_eligible FROM asset_daily_status
    UNION ALL
    SELECT 'asset_features', asset, reference_date, feature_status = 'complete' FROM asset_features
    UNION ALL
    SELECT 'ranking_snapshot', asset, reference_date, has_complete_features FROM ranking_snapshot
)
GROUP BY ALL
