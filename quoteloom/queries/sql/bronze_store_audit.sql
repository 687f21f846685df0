SELECT asset, count(*) AS total_rows,
       count(*) FILTER (date IS NULL OR close IS NULL OR ticker IS NULL) AS null_rows,
       count(*) - count(DISTINCT (ticker, date)) AS repeated_rows,
       max(date) AS last_date, min(close) FILTER (is_last) AS last_close,
       null_rows = 0 AND repeated_rows = 0 AND coalesce(last_close, 0) > 0 AS passed
FROM (
    SELECT asset, ticker, date, nullif(close, 'NaN'::DOUBLE) AS close,
           date = max(date) OVER (PARTITION BY asset) AS is_last
    FROM bronze_prices
)
GROUP BY asset
