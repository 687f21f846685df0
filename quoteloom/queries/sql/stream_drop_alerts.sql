-- uses: bronze_ingest, prices_clean
WITH known AS (
    FROM (
        SELECT asset, date AS day, adj_close AS price FROM prices_clean
        UNION ALL SELECT asset, date::DATE, adj_close FROM bronze_ingest
    )
    WHERE price > 0 AND isfinite(price)
)
SELECT run_date, b.asset, date, adj_close, max(price) AS peak_adj_close,
       adj_close / max(price) - 1 AS fall
FROM bronze_ingest b JOIN known k ON k.asset = b.asset AND date::DATE - day BETWEEN 1 AND 30
WHERE adj_close > 0
GROUP BY run_date, b.asset, date, adj_close
HAVING fall <= -0.10
