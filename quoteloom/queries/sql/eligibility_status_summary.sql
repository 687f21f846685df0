-- uses: asset_daily_status
SELECT date, eligibility_status, count(*) AS asset_count FROM asset_daily_status GROUP BY ALL
