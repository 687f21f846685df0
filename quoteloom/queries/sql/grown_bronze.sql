-- The store once every run is ingested.
-- uses: appended_bars
SELECT * FROM bronze_prices UNION ALL BY NAME SELECT * FROM appended_bars
