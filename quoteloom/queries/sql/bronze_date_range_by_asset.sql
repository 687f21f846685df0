-- uses: bronze_summary_by_asset
SELECT asset, min(min_date) AS min_date, max(max_date) AS max_date,
       (max(max_date)::DATE - min(min_date)::DATE)::INT AS span_days
FROM bronze_summary_by_asset
GROUP BY asset
