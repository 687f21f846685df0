-- uses: asset_features
WITH sides AS (
    SELECT *, if(trend_ratio > 1, 'up', 'down') AS direction,
           row_number() OVER (PARTITION BY asset ORDER BY reference_date)
               - row_number() OVER (PARTITION BY asset, trend_ratio > 1 ORDER BY reference_date)
               AS stretch
    FROM asset_features
    WHERE trend_ratio IS NOT NULL
), stretches AS (
    SELECT asset, min(reference_date) AS reference_date, direction,
           arg_min(adj_close, reference_date) AS adj_close,
           arg_min(trend_ratio, reference_date) AS trend_ratio, count(*) AS bars
    FROM sides
    GROUP BY asset, direction, stretch
)
SELECT * EXCLUDE (bars),
       lag(bars) OVER (PARTITION BY asset ORDER BY reference_date) AS previous_trend_bars
FROM stretches
QUALIFY previous_trend_bars IS NOT NULL
