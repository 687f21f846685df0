-- uses: asset_features, ranking_snapshot
WITH month_ends AS (
    SELECT max(reference_date) AS reference_date,
           lead(max(reference_date)) OVER (ORDER BY max(reference_date)) AS next_end
    FROM ranking_snapshot
    GROUP BY date_trunc('month', reference_date)
), scored AS (
    SELECT reference_date, rank_position, asset, score, next_end, adj_close
    FROM ranking_snapshot
    JOIN month_ends USING (reference_date)
    JOIN asset_features USING (reference_date, asset)
    WHERE has_complete_features
), outcomes AS (
    SELECT s.reference_date, rank_position, s.asset, score,
           later.adj_close / s.adj_close - 1 AS next_month_return
    FROM scored s
    ASOF LEFT JOIN asset_features later
        ON later.asset = s.asset AND next_end >= later.reference_date
)
SELECT *, avg(next_month_return) OVER (PARTITION BY reference_date) AS benchmark_return
FROM outcomes
QUALIFY rank_position <= 5
