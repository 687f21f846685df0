-- uses: asset_daily_status
SELECT asset, ticker, asset_type, date, prev_date, days_since_prev_trade, eligibility_status
FROM asset_daily_status
WHERE days_since_prev_trade >= 6
