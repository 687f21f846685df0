-- The trailing period of each asset and number of days in a table named wanted_periods.
WITH period_rows AS (
    SELECT asset, window_days, reference_date, adj_close,
           max(adj_close) OVER (PARTITION BY asset, window_days ORDER BY reference_date) AS peak
    FROM wanted_periods
    JOIN (SELECT *, max(reference_date) OVER (PARTITION BY asset) AS last_date FROM asset_features)
        USING (asset)
    WHERE last_date - reference_date <= window_days
)
SELECT asset, window_days,
       min(reference_date) AS reference_start_date, max(reference_date) AS reference_end_date,
       count(*) AS observations,
       arg_min(adj_close, reference_date) AS start_adj_close,
       arg_max(adj_close, reference_date) AS latest_adj_close,
       latest_adj_close / start_adj_close - 1 AS period_return,
       max(adj_close) AS high_adj_close, min(adj_close) AS low_adj_close,
       min(adj_close / peak - 1) AS max_drawdown_in_window
FROM period_rows
GROUP BY asset, window_days
