-- uses: prices_clean, asset_daily_status
SELECT table_name, period, count(*) AS row_count, count(DISTINCT asset) AS asset_count,
       min(date) AS min_date, max(date) AS max_date, count(*) FILTER (flag) AS flagged_rows
FROM (
    SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period
    FROM (
        SELECT 'prices_clean' AS table_name, asset, date, is_volume_missing AS flag
        FROM prices_clean
        UNION ALL
        SELECT 'asset_daily_status', asset, date, NOT is_feature_eligible FROM asset_daily_status
    )
)
GROUP BY ALL
