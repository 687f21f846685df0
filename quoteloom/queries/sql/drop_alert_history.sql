-- uses: asset_features
WITH period_rows AS (
    SELECT f.asset, f.reference_date, e.reference_date AS day, e.adj_close,
           max(e.adj_close) OVER (PARTITION BY f.asset, f.reference_date ORDER BY e.reference_date)
               AS peak
    FROM (SELECT asset, reference_date, unnest(range(31))::INT AS back FROM asset_features) f
    JOIN asset_features e ON e.asset = f.asset AND e.reference_date = f.reference_date - back
), checked AS (
    SELECT asset, reference_date,
           arg_max(adj_close, day) / arg_min(adj_close, day) - 1 AS period_return,
           min(adj_close / peak - 1) AS max_drawdown_in_window,
           least(period_return, max_drawdown_in_window) <= -0.10 AS fired
    FROM period_rows
    GROUP BY asset, reference_date
)
SELECT * EXCLUDE (fired),
       NOT lag(fired, 1, false) OVER (PARTITION BY asset ORDER BY reference_date) AS is_new
FROM checked
QUALIFY fired
