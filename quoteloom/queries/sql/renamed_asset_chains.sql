-- uses: prices_clean
WITH RECURSIVE links AS (
    SELECT a.asset, b.asset AS other
    FROM prices_clean a JOIN prices_clean b USING (date, open, high, low, close, volume)
    WHERE volume > 0 AND a.asset <> b.asset
    GROUP BY ALL
    HAVING count(*) >= 5
), reachable AS (
    SELECT asset, other FROM links
    UNION
    SELECT r.asset, l.other FROM reachable r JOIN links l ON l.asset = r.other
)
SELECT r.asset, min(other) AS group_asset, count(DISTINCT other) AS group_size,
       first(other ORDER BY date DESC, other) AS current_asset,
       count(*) FILTER (other = r.asset) AS own_days, count(DISTINCT date) AS combined_days
FROM reachable r JOIN prices_clean p ON p.asset = other
GROUP BY r.asset
