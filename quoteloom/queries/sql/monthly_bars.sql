-- uses: prices_clean
WITH months AS (
    SELECT asset, date_trunc('month', date)::DATE AS month_start,
           first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY date) AS close, last(adj_close ORDER BY date) AS adj_close,
           sum(volume)::BIGINT AS volume, count(*) AS bars
    FROM prices_clean
    GROUP BY ALL
)
SELECT m.*, m.adj_close / nullif(e.adj_close, 0) - 1 AS monthly_return
FROM months m
LEFT JOIN months e ON e.asset = m.asset AND e.month_start = m.month_start - INTERVAL 1 MONTH
