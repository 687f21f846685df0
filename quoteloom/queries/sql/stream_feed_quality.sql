-- uses: landed_bars
SELECT run_date, source, count(*) AS total_rows, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (date::DATE < run_date - 5) AS late_rows,
       count(*) FILTER (date IS NULL OR open + high + low + close + adj_close + volume IS NULL)
           AS null_rows,
       count(*) FILTER (least(open, high, low, close, adj_close, volume) < 0) AS negative_rows,
       count(*) FILTER (low > least(open, close) + 0.001 OR greatest(open, close) > high + 0.001)
           AS out_of_range_rows
FROM landed_bars
GROUP BY run_date, source
