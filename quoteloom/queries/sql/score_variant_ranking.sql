-- uses: asset_features, score_factors, ranking_snapshot
WITH factors AS (
    UNPIVOT (SELECT * FROM asset_features WHERE feature_status = 'complete')
    ON trend_ratio, return_90d, sharpe_like_90d, volatility_30d, drawdown_252d
    INTO NAME factor VALUE value
), placed_in_type AS (
    SELECT reference_date, asset, factor,
           (rank() OVER (peers ORDER BY value) + count(*) OVER (peers ORDER BY value)) / 2
               / count(*) OVER peers AS pct
    FROM factors
    WINDOW peers AS (PARTITION BY reference_date, asset_type, factor)
), scores AS (
    SELECT 'shallow_drawdown' AS version, reference_date, asset,
           0.30 * trend_pct + 0.30 * momentum_pct + 0.25 * sharpe_pct
               + 0.10 * (1 - volatility_pct) + 0.05 * drawdown_pct AS score
    FROM score_factors
    UNION ALL
    SELECT 'within_type', reference_date, asset,
           0.30 * max(pct) FILTER (factor = 'trend_ratio')
               + 0.30 * max(pct) FILTER (factor = 'return_90d')
               + 0.25 * max(pct) FILTER (factor = 'sharpe_like_90d')
               + 0.10 * (1 - max(pct) FILTER (factor = 'volatility_30d'))
               + 0.05 * (1 - max(pct) FILTER (factor = 'drawdown_252d'))
    FROM placed_in_type
    GROUP BY reference_date, asset
)
SELECT version AS score_version, reference_date, asset, asset_type, s.score,
       (row_number() OVER (
           PARTITION BY version, reference_date, if(version = 'within_type', asset_type, '')
           ORDER BY s.score DESC, asset
       ))::INT AS rank_position,
       r.rank_position AS v1_rank_position
FROM scores s JOIN ranking_snapshot r USING (reference_date, asset)
