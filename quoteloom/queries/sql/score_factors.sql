-- uses: asset_features
WITH factors AS (
    UNPIVOT (SELECT * FROM asset_features WHERE feature_status = 'complete')
    ON trend_ratio, return_90d, sharpe_like_90d, volatility_30d, drawdown_252d
    INTO NAME factor VALUE value
), placed AS (
    SELECT reference_date, asset, factor,
           (rank() OVER (PARTITION BY reference_date, factor ORDER BY value)
                + (count(*) OVER (PARTITION BY reference_date, factor, value) - 1) / 2)
               / count(*) OVER (PARTITION BY reference_date, factor) AS pct
    FROM factors
), percentiles AS (
    SELECT reference_date, asset,
           max(pct) FILTER (factor = 'trend_ratio') AS trend_pct,
           max(pct) FILTER (factor = 'return_90d') AS momentum_pct,
           max(pct) FILTER (factor = 'sharpe_like_90d') AS sharpe_pct,
           max(pct) FILTER (factor = 'volatility_30d') AS volatility_pct,
           max(pct) FILTER (factor = 'drawdown_252d') AS drawdown_pct
    FROM placed
    GROUP BY ALL
)
SELECT *, 0.30 * trend_pct + 0.30 * momentum_pct + 0.25 * sharpe_pct
              + 0.10 * (1 - volatility_pct) + 0.05 * (1 - drawdown_pct) AS score
FROM percentiles
