-- uses: landed_bars, load_steps
SELECT run_date, date, open, high, low, close, adj_close, volume, asset, ticker
FROM landed_bars JOIN load_steps USING (run_date, asset)
WHERE mark_after IS DISTINCT FROM mark_before AND (mark_before IS NULL OR date > mark_before)
