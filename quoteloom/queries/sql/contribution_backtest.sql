-- uses: asset_features, ranking_snapshot
WITH month_ends AS (
    SELECT max(reference_date) AS reference_date
    FROM ranking_snapshot
    GROUP BY date_trunc('month', reference_date)
), scored AS (
    SELECT reference_date AS bought_on, asset, adj_close, is_top_pick
    FROM ranking_snapshot
    JOIN month_ends USING (reference_date)
    JOIN asset_features USING (reference_date, asset)
    WHERE has_complete_features
), purchases AS (
    SELECT 'top_pick' AS strategy, *, 1::DOUBLE AS amount FROM scored WHERE is_top_pick
    UNION ALL
    SELECT 'all_scored', *, 1 / count(*) OVER (PARTITION BY bought_on) FROM scored
), holdings AS (
    SELECT strategy, reference_date, asset, sum(amount / adj_close) AS units, sum(amount) AS paid,
           sum(if(bought_on = reference_date, amount, 0)) AS paid_today
    FROM purchases JOIN month_ends ON bought_on <= reference_date
    GROUP BY ALL
), portfolios AS (
    SELECT strategy, h.reference_date, sum(paid) AS contributed, count(*) AS assets_held,
           sum(units * adj_close) AS portfolio_value,
           max(units * adj_close) / sum(units * adj_close) AS largest_share,
           sum(paid_today) AS paid_today
    FROM holdings h
    ASOF JOIN asset_features f ON f.asset = h.asset AND h.reference_date >= f.reference_date
    GROUP BY ALL
)
SELECT * EXCLUDE (paid_today),
       (portfolio_value - paid_today)
           / lag(portfolio_value) OVER (PARTITION BY strategy ORDER BY reference_date) - 1
           AS monthly_return
FROM portfolios
