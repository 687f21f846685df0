FROM bronze_prices
SELECT asset, ticker, min(date) AS min_date, max(date) AS max_date, count(*) AS total_rows
GROUP BY ALL
