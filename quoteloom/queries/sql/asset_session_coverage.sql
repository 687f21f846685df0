-- uses: prices_clean
WITH sessions AS (
    SELECT DISTINCT date AS session FROM prices_clean
), spans AS (
    SELECT asset, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
    FROM prices_clean
    GROUP BY asset
), expected AS (
    SELECT s.asset, p.date, count(p.date) OVER (PARTITION BY s.asset ORDER BY session) AS bars_seen
    FROM spans s
    JOIN sessions ON session BETWEEN first_date AND last_date
    LEFT JOIN prices_clean p ON p.asset = s.asset AND p.date = session
), holes AS (
    SELECT asset, sum(missed)::BIGINT AS missing_sessions, max(missed) AS longest_missing_run
    FROM (SELECT asset, count(*) - count(date) AS missed FROM expected GROUP BY asset, bars_seen)
    GROUP BY asset
)
SELECT asset, coalesce(bars, 0) AS bars, first_date, last_date,
       missing_sessions, longest_missing_run,
       if(last_date IS NULL, NULL, (SELECT count(*) FROM sessions WHERE session > last_date))
           AS sessions_behind,
       CASE WHEN last_date IS NULL THEN 'never_loaded'
            WHEN last_date = max(last_date) OVER () THEN 'current' ELSE 'stale' END AS freshness
FROM asset_catalog LEFT JOIN spans USING (asset) LEFT JOIN holes USING (asset)
