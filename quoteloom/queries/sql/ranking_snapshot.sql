-- uses: asset_daily_status, asset_features, score_factors, ranking_signals
WITH ranked AS MATERIALIZED (
    SELECT f.reference_date, f.asset, f.ticker, f.asset_type, coalesce(q.score, 0) AS score,
           (row_number() OVER (
               PARTITION BY f.reference_date
               ORDER BY q.score DESC NULLS LAST, is_feature_eligible DESC, f.asset
           ))::INT AS rank_position,
           eligibility_status, q.score IS NOT NULL AS is_scored
    FROM asset_features f
    JOIN asset_daily_status s ON s.asset = f.asset AND s.date = f.reference_date
    LEFT JOIN score_factors q ON q.asset = f.asset AND q.reference_date = f.reference_date
)
SELECT r.reference_date, r.asset, r.ticker, r.asset_type, r.score, r.rank_position,
       CASE WHEN NOT r.is_scored THEN 'tail' WHEN r.rank_position <= 3 THEN 'top_3'
            WHEN r.rank_position <= 5 THEN 'top_5' ELSE 'middle' END AS ranking_bucket,
       r.eligibility_status, 'v1' AS score_version, r.is_scored AS has_complete_features,
       (w.rank_position - r.rank_position)::DOUBLE AS rank_delta_7d,
       (m.rank_position - r.rank_position)::DOUBLE AS rank_delta_30d,
       r.score - w.score AS score_delta_7d, r.score - m.score AS score_delta_30d,
       primary_signal, secondary_signal, r.is_scored AND r.rank_position = 1 AS is_top_pick
FROM ranked r
JOIN ranking_signals g ON g.asset = r.asset AND g.reference_date = r.reference_date
ASOF LEFT JOIN ranked w ON w.asset = r.asset AND r.reference_date - 7 >= w.reference_date
ASOF LEFT JOIN ranked m ON m.asset = r.asset AND r.reference_date - 30 >= m.reference_date
