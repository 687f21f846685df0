-- uses: asset_daily_status
SELECT asset, ticker, asset_type, date, history_length_days, has_min_history_252d,
       is_feature_eligible, eligibility_status
FROM asset_daily_status
QUALIFY date = max(date) OVER (PARTITION BY asset)
