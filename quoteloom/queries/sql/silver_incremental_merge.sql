-- uses: silver_rows, grown_bronze
WITH bronze_prices AS (FROM grown_bronze),
     earlier AS (SELECT asset, date, silver_rows AS was FROM silver_rows),
     later AS (SELECT *, rebuilt AS is_now FROM ({{silver_rows}}) rebuilt)
SELECT asset, date,
       CASE WHEN earlier.asset IS NULL THEN 'inserted' WHEN later.asset IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       adj_close, volume, prev_date, history_length_days, eligibility_status
FROM earlier FULL JOIN later USING (asset, date)
WHERE was IS DISTINCT FROM is_now
