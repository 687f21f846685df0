-- uses: ranking_snapshot
WITH today AS (
    SELECT *, unnest([7, 30]) AS horizon_days FROM ranking_snapshot
    WHERE reference_date = (SELECT max(reference_date) FROM ranking_snapshot)
), moves AS (
    SELECT horizon_days, t.asset, t.rank_position, e.reference_date AS prior_date,
           (e.rank_position - t.rank_position)::DOUBLE AS rank_delta,
           t.score - e.score AS score_delta, if(rank_delta > 0, 'up', 'down') AS direction,
           t.has_complete_features AND e.has_complete_features AS both_scored
    FROM today t
    JOIN ranking_snapshot e
        ON e.asset = t.asset AND e.reference_date <= t.reference_date - horizon_days
    QUALIFY e.reference_date = max(e.reference_date) OVER (PARTITION BY t.asset, horizon_days)
)
SELECT * EXCLUDE (both_scored),
       (row_number() OVER (
           PARTITION BY horizon_days, direction ORDER BY abs(rank_delta) DESC, rank_position
       ))::INT AS mover_no
FROM moves
WHERE both_scored AND rank_delta <> 0
QUALIFY mover_no <= 10
