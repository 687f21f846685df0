-- uses: period_answers
SELECT * EXCLUDE (tool, threshold_pct) FROM period_answers WHERE tool = 'history'
