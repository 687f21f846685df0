SELECT asset, c.ticker, max(date) AS last_stored_date,
       coalesce(max(date)::DATE + 1, DATE '2015-01-01') AS start_date,
       max(date) IS NULL AS is_initial_load
FROM asset_catalog c LEFT JOIN bronze_prices USING (asset)
GROUP BY asset, c.ticker
