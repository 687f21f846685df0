-- uses: forward_returns, score_factors
WITH factors AS (
    UNPIVOT (FROM forward_returns JOIN score_factors USING (reference_date, asset))
    ON trend_ratio, return_90d, sharpe_like_90d, volatility_30d, drawdown_252d, score
    INTO NAME factor VALUE value
), ranks AS (
    -- The ascending less the descending rank is a linear function of the mean rank of a tie.
    SELECT reference_date, factor,
           rank() OVER (day ORDER BY value) - rank() OVER (day ORDER BY value DESC) AS x,
           rank() OVER (day ORDER BY forward_return)
               - rank() OVER (day ORDER BY forward_return DESC) AS y
    FROM factors
    WINDOW day AS (PARTITION BY reference_date, factor)
), daily AS (
    SELECT reference_date, factor, corr(x, y) AS correlation
    FROM ranks
    GROUP BY reference_date, factor
    HAVING count(*) >= 5 AND max(x) > 0 AND max(y) > 0
)
SELECT factor, date_trunc('month', reference_date)::DATE AS month_start, count(*) AS dates,
       avg(correlation) AS mean_correlation
FROM daily
GROUP BY ALL
