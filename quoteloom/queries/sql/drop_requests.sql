-- uses: period_answers
SELECT request_id, code, status, error_code, window_days,
       CASE WHEN threshold_pct IS NULL OR isnan(threshold_pct) THEN 0.10
            WHEN threshold_pct > 1 THEN threshold_pct / 100
            ELSE abs(threshold_pct) END AS threshold,
       reference_start_date, reference_end_date, period_return, max_drawdown_in_window,
       period_return <= -threshold AS period_return_breached,
       max_drawdown_in_window <= -threshold AS max_drawdown_breached,
       period_return_breached OR max_drawdown_breached AS drop_detected
FROM period_answers
WHERE tool = 'drop'
