-- uses: latest_recommendations
SELECT r.* EXCLUDE (ticker, asset_type, is_top_pick),
       coalesce(main.label, primary_signal) AS primary_signal_label,
       coalesce(support.label, secondary_signal) AS secondary_signal_label
FROM latest_recommendations r
LEFT JOIN code_labels main ON main.code = primary_signal
LEFT JOIN code_labels support ON support.code = secondary_signal
