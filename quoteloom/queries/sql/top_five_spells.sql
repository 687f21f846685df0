-- uses: ranking_snapshot
WITH leaders AS (
    SELECT *, dense_rank() OVER (ORDER BY reference_date DESC) AS age
    FROM ranking_snapshot
    QUALIFY ranking_bucket IN ('top_3', 'top_5')
)
SELECT asset, min(reference_date) AS start_date, max(reference_date) AS end_date,
       count(*) AS sessions, min(rank_position) AS best_rank,
       count(*) FILTER (is_top_pick) AS top_pick_sessions, avg(score) AS mean_score,
       min(age) = 1 AS is_current
FROM (SELECT *, age - row_number() OVER (PARTITION BY asset ORDER BY age) AS spell FROM leaders)
GROUP BY asset, spell
