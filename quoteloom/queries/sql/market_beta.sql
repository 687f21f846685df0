-- uses: asset_features
WITH returns AS (
    SELECT asset, reference_date, daily_return,
           avg(daily_return) OVER (PARTITION BY reference_date) AS market_return
    FROM asset_features
    WHERE daily_return IS NOT NULL
), rolled AS (
    SELECT *, regr_slope(daily_return, market_return) OVER w AS slope,
           corr(daily_return, market_return) OVER w AS correlation,
           count(*) OVER w = 90 AND min(market_return) OVER w < max(market_return) OVER w
               AS is_defined,
           min(daily_return) OVER w < max(daily_return) OVER w AS varies
    FROM returns
    WINDOW w AS (PARTITION BY asset ORDER BY reference_date ROWS 89 PRECEDING)
)
SELECT asset, reference_date, market_return,
       CASE WHEN is_defined THEN if(varies, slope, 0) END AS beta_90d,
       CASE WHEN is_defined AND varies THEN correlation END AS correlation_90d
FROM rolled
