-- uses: forward_returns, ranking_snapshot
SELECT year(reference_date)::INT AS reference_year,
       (5 * (rank_position - 1) // assets + 1)::INT AS quintile,
       count(*) AS observations, avg(forward_return) AS mean_forward_return,
       quantile_cont(forward_return, 0.5) AS median_forward_return,
       count(*) FILTER (forward_return > 0) / count(*) AS positive_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY reference_date) AS assets
    FROM ranking_snapshot
    WHERE has_complete_features
)
JOIN forward_returns USING (reference_date, asset)
WHERE assets >= 5
GROUP BY ALL
