-- uses: appended_bars
SELECT asset, count(*) AS total_rows, count(is_added) AS added_rows,
       min(date) AS min_date, max(date) AS max_date
FROM (FROM bronze_prices UNION ALL BY NAME SELECT *, true AS is_added FROM appended_bars)
GROUP BY asset
