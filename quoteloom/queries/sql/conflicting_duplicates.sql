-- uses: typed_bars
SELECT asset, date, count(*) AS total_rows,
       count(DISTINCT (ticker, open, high, low, close, adj_close, volume)) AS distinct_payloads
FROM typed_bars
GROUP BY asset, date
HAVING distinct_payloads > 1
