-- uses: asset_features
WITH peaks AS (
    SELECT asset, reference_date AS peak_date, adj_close AS peak,
           lead(reference_date) OVER (PARTITION BY asset ORDER BY reference_date) AS recovery_date
    FROM (
        FROM asset_features
        QUALIFY adj_close >= max(adj_close) OVER (PARTITION BY asset ORDER BY reference_date)
    )
)
SELECT f.asset, peak_date, first(reference_date ORDER BY adj_close, reference_date) AS trough_date,
       recovery_date, min(adj_close / peak - 1) AS depth,
       count(*) FILTER (reference_date > peak_date) AS bars_under_water
FROM asset_features f ASOF JOIN peaks p ON p.asset = f.asset AND reference_date >= peak_date
GROUP BY f.asset, peak_date, recovery_date
HAVING depth <= -0.20
