-- uses: asset_daily_status
SELECT asset, ticker, asset_type, date, history_length_days, is_zero_volume, is_volume_missing,
       is_feature_eligible, eligibility_status
FROM asset_daily_status
QUALIFY is_feature_eligible AND date = max(date) OVER (PARTITION BY asset)
