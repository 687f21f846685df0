-- Each distinct bar with its copies and the first cleaning step that removes it.
-- uses: typed_bars
SELECT b.*, c.asset_type, c.source,
       CASE WHEN count(*) OVER (PARTITION BY b.asset, date) > 1 THEN 'conflict'
            WHEN open = 0 AND high = 0 AND low = 0 AND close > 0 AND coalesce(volume, 0) = 0
                THEN 'placeholder'
            WHEN c.asset IS NULL THEN 'uncatalogued'
            WHEN date IS NOT NULL AND b.ticker IS NOT NULL
                AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND adj_close >= 0
                AND coalesce(volume, 0) >= 0
                AND low <= least(open, close) + 0.001 AND greatest(open, close) <= high + 0.001
                THEN 'clean'
            ELSE 'invalid' END AS fate
FROM (SELECT *, count(*) AS copies FROM typed_bars GROUP BY ALL) b
LEFT JOIN asset_catalog c ON b.asset = c.asset
