-- uses: prices_clean
FROM prices_clean
SELECT asset, ticker, asset_type, min(date) AS min_date, max(date) AS max_date,
       count(*) AS total_rows, count(*) FILTER (is_volume_missing) AS volume_missing_rows
GROUP BY ALL
