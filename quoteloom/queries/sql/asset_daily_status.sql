-- uses: prices_clean
WITH numbered AS (
    SELECT *, lag(date) OVER history AS prev_date, (row_number() OVER history)::INT AS bars
    FROM prices_clean
    WINDOW history AS (PARTITION BY asset ORDER BY date)
)
SELECT date, asset, ticker, asset_type, true AS is_price_valid, is_volume_missing,
       volume = 0 AS is_zero_volume, prev_date, (date - prev_date)::INT AS days_since_prev_trade,
       coalesce(date - prev_date > 5, false) AS has_calendar_gap_anomaly,
       bars AS history_length_days, bars >= 30 AS has_min_history_30d,
       bars >= 90 AS has_min_history_90d, bars >= 252 AS has_min_history_252d,
       bars >= 252 AND NOT has_calendar_gap_anomaly AND NOT is_volume_missing
           AS is_feature_eligible,
       CASE WHEN has_calendar_gap_anomaly THEN 'calendar_gap_anomaly'
            WHEN bars < 252 THEN 'insufficient_history'
            WHEN is_volume_missing THEN 'volume_missing'
            ELSE 'eligible' END AS eligibility_status
FROM numbered
