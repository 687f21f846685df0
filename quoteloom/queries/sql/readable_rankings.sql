-- uses: latest_recommendations, shown_codes
WITH moved AS (
    SELECT *,
           [CASE sign(delta) WHEN 1 THEN 'Improved ' || delta::INT
                             WHEN -1 THEN 'Worsened ' || (-delta)::INT
                             WHEN 0 THEN 'Stable' ELSE 'No history' END
            FOR delta IN [rank_delta_7d, rank_delta_30d]] AS moves
    FROM latest_recommendations
)
SELECT rank_position, asset, printf('%.2f', score) AS score_text,
       (SELECT shown FROM shown_codes WHERE code = ranking_bucket) AS bucket_label,
       (SELECT shown FROM shown_codes WHERE code = primary_signal) AS primary_signal_label,
       (SELECT shown FROM shown_codes WHERE code = secondary_signal) AS secondary_signal_label,
       coalesce(printf('%.2f%%', return_90d * 100), '-') AS return_90d_text,
       coalesce(printf('%.2f%%', volatility_30d * 100), '-') AS volatility_30d_text,
       coalesce(printf('%.2f%%', drawdown_252d * 100), '-') AS drawdown_252d_text,
       (SELECT shown FROM shown_codes WHERE code = momentum_bucket) AS momentum_label,
       (SELECT shown FROM shown_codes WHERE code = risk_bucket) AS risk_label,
       moves[1] AS rank_move_7d, moves[2] AS rank_move_30d
FROM moved
