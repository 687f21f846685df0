-- Each feature row that has a 30th later row, with the return until then.
-- uses: asset_features
SELECT *, lead(adj_close, 30) OVER history / adj_close - 1 AS forward_return,
       lead(reference_date, 30) OVER history AS forward_date
FROM asset_features
WINDOW history AS (PARTITION BY asset ORDER BY reference_date)
QUALIFY forward_date IS NOT NULL
