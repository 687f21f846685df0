-- uses: asset_features, score_factors
WITH current AS (
    SELECT *, unnest([7, 30]) AS horizon_days FROM score_factors
), effects AS (
    SELECT c.reference_date, c.asset, horizon_days, p.reference_date AS prior_date,
           c.score - p.score AS score_delta,
           0.30 * (c.trend_pct - p.trend_pct) AS trend_effect,
           0.30 * (c.momentum_pct - p.momentum_pct) AS momentum_effect,
           0.25 * (c.sharpe_pct - p.sharpe_pct) AS sharpe_effect,
           -0.10 * (c.volatility_pct - p.volatility_pct) AS volatility_effect,
           -0.05 * (c.drawdown_pct - p.drawdown_pct) AS drawdown_effect
    FROM current c
    ASOF JOIN asset_features f
        ON f.asset = c.asset AND c.reference_date - horizon_days >= f.reference_date
    JOIN score_factors p ON p.asset = f.asset AND p.reference_date = f.reference_date
)
SELECT * EXCLUDE (largest),
       CASE WHEN largest < 1e-12 THEN NULL
            WHEN largest - abs(trend_effect) <= 1e-12 THEN 'trend'
            WHEN largest - abs(momentum_effect) <= 1e-12 THEN 'momentum'
            WHEN largest - abs(sharpe_effect) <= 1e-12 THEN 'sharpe'
            WHEN largest - abs(volatility_effect) <= 1e-12 THEN 'volatility'
            ELSE 'drawdown' END AS main_driver
FROM (
    SELECT *, greatest(abs(trend_effect), abs(momentum_effect), abs(sharpe_effect),
                       abs(volatility_effect), abs(drawdown_effect)) AS largest
    FROM effects
)
