-- uses: judged_bars
SELECT date, asset, ticker, asset_type, source, open, high, low, close, adj_close,
       coalesce(volume, 0) AS volume, judged_bars.volume IS NULL AS is_volume_missing
FROM judged_bars
WHERE fate = 'clean'
