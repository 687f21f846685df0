-- uses: prices_clean, asset_daily_status
WITH priced AS (
    SELECT date, asset, p.ticker, p.asset_type, close, adj_close, eligibility_status,
           row_number() OVER history AS bars,
           adj_close / lag(adj_close, 1) OVER history - 1 AS daily_return,
           adj_close / lag(adj_close, 30) OVER history - 1 AS return_30d,
           adj_close / lag(adj_close, 90) OVER history - 1 AS return_90d,
           adj_close / lag(adj_close, 252) OVER history - 1 AS return_252d
    FROM prices_clean p JOIN asset_daily_status USING (asset, date)
    WHERE close > 0 AND adj_close > 0 AND isfinite(close) AND isfinite(adj_close)
    WINDOW history AS (PARTITION BY asset ORDER BY date)
), windows AS (
    -- Lists, because a windowed sum's last bit depends on the row's place in the table, and
    -- equal histories must tie.
    SELECT *, list(adj_close) OVER w90 AS prices, list(daily_return) OVER w90 AS returns,
           adj_close / max(adj_close) OVER w252 - 1 AS drawdown_252d,
           adj_close / min(adj_close) OVER w252 - 1 AS price_vs_52w_low
    FROM priced
    WINDOW w90 AS (PARTITION BY asset ORDER BY date ROWS 89 PRECEDING),
           w252 AS (PARTITION BY asset ORDER BY date ROWS 251 PRECEDING)
), rolled AS (
    SELECT * EXCLUDE (prices, returns),
           CASE WHEN bars < 20 THEN NULL
                WHEN list_min(prices[-20:]) = list_max(prices[-20:]) THEN adj_close
                ELSE list_sum(prices[-20:]) / 20 END AS ma_20,
           CASE WHEN bars < 90 THEN NULL
                WHEN list_min(prices) = list_max(prices) THEN adj_close
                ELSE list_sum(prices) / 90 END AS ma_90,
           CASE WHEN bars <= 30 THEN NULL
                WHEN list_min(returns[-30:]) = list_max(returns[-30:]) THEN 0
                ELSE list_stddev_pop(returns[-30:]) * sqrt(252) END AS volatility_30d,
           CASE WHEN bars > 90 AND list_min(returns) < list_max(returns)
                THEN list_avg(returns) / list_stddev_pop(returns) * sqrt(252)
                END AS sharpe_like_90d
    FROM windows
)
SELECT date AS reference_date, asset, ticker, asset_type, close, adj_close,
       daily_return, return_30d, return_90d, return_252d, volatility_30d, drawdown_252d,
       ma_20, ma_90, ma_20 / ma_90 AS trend_ratio, sharpe_like_90d,
       least(bars, 252)::INT AS data_points_252d,
       CASE WHEN eligibility_status <> 'eligible' THEN eligibility_status
            WHEN bars < 252 OR sharpe_like_90d IS NULL THEN 'insufficient_history'
            ELSE 'complete' END AS feature_status,
       adj_close / ma_20 - 1 AS distance_to_ma20, adj_close / ma_90 - 1 AS distance_to_ma90,
       drawdown_252d AS price_vs_52w_high, price_vs_52w_low,
       CASE WHEN return_90d >= 0.15 THEN 'strong' WHEN return_90d <= -0.05 THEN 'weak'
            ELSE 'neutral' END AS momentum_bucket,
       CASE WHEN volatility_30d <= 0.20 THEN 'low' WHEN volatility_30d <= 0.35 THEN 'medium'
            ELSE 'high' END AS risk_bucket
FROM rolled
