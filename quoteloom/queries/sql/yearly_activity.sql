-- Rows, trading days and volume of each stored asset code, year by year.
SELECT asset,
       CAST(year(date) AS INT) AS bar_year,
       count(*) AS total_rows,
       count(DISTINCT CAST(date AS DATE)) AS trading_days,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM bronze_prices
GROUP BY ALL
