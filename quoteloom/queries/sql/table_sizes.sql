-- uses: prices_clean, asset_daily_status, asset_features, ranking_snapshot
SELECT table_name, count(*) AS row_count, count(DISTINCT asset) AS asset_count,
       min(day) AS min_date, max(day) AS max_date
FROM (
    SELECT 'bronze_prices' AS table_name, asset, date::DATE AS day FROM bronze_prices
    UNION ALL SELECT 'prices_clean', asset, date FROM prices_clean
    UNION ALL SELECT 'asset_daily_status', asset, date FROM asset_daily_status
    UNION ALL SELECT 'asset_features', asset, reference_date FROM asset_features
    UNION ALL SELECT 'ranking_snapshot', asset, reference_date FROM ranking_snapshot
)
GROUP BY table_name
