-- uses: screened_rows
SELECT screen_id, (row_number() OVER (PARTITION BY screen_id ORDER BY rank_position))::INT
           AS card_no,
       asset, rank_position, score, ranking_bucket, primary_signal, secondary_signal,
       return_90d, volatility_30d, drawdown_252d, rank_delta_7d
FROM screened_rows
QUALIFY card_no <= 5
