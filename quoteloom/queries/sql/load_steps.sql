-- Every watched asset's mark before and after each run, applying one run at a time.
-- uses: landed_bars
WITH RECURSIVE runs AS (
    SELECT list(DISTINCT run_date ORDER BY run_date) AS dates FROM provider_bars
), steps(step, run_date, asset, mark_before, mark_after) AS (
    SELECT 0, NULL::DATE, asset, NULL::TIMESTAMP, max(date)
    FROM asset_catalog LEFT JOIN bronze_prices USING (asset)
    GROUP BY asset
    UNION ALL
    SELECT s.step, s.run_date, s.asset, s.mark,
           if(bool_and(is_sound) AND count(DISTINCT date) = count(*), max(date), s.mark)
    FROM (
        SELECT step + 1 AS step, (SELECT dates FROM runs)[steps.step + 1] AS run_date, asset,
               mark_after AS mark
        FROM steps
    ) s
    LEFT JOIN landed_bars b
        ON b.asset = s.asset AND b.run_date = s.run_date AND (s.mark IS NULL OR date > s.mark)
    WHERE s.run_date IS NOT NULL
    GROUP BY s.step, s.run_date, s.asset, s.mark
)
SELECT * EXCLUDE (step) FROM steps WHERE step > 0
