-- uses: current_features
WITH wanted_periods AS (SELECT asset, 30 AS window_days FROM current_features)
SELECT asset, reference_start_date, reference_end_date, period_return, max_drawdown_in_window,
       period_return <= -0.10 AS period_return_breached,
       max_drawdown_in_window <= -0.10 AS max_drawdown_breached,
       least(period_return, max_drawdown_in_window) <= -0.10 AS drop_detected
FROM ({{period_figures}})
