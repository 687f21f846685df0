-- uses: prices_clean, ranking_snapshot
SELECT * FROM ranking_snapshot
WHERE reference_date >= (SELECT date_trunc('month', max(date)) FROM prices_clean)
