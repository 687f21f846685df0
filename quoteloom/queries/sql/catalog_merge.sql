-- uses: catalog_strict_load
WITH taken AS (
    SELECT asset, asset_type, source, ticker
    FROM catalog_strict_load line
    WHERE problem IS NULL
      AND NOT EXISTS (FROM asset_catalog c WHERE c.ticker = line.ticker AND c.asset <> line.asset)
)
SELECT *, CASE WHEN asset NOT IN (SELECT asset FROM asset_catalog) THEN 'inserted'
               WHEN asset IN (SELECT asset FROM asset_catalog NATURAL JOIN taken) THEN 'unchanged'
               ELSE 'updated' END AS action
FROM taken
UNION ALL BY NAME
SELECT *, 'unlisted' AS action FROM asset_catalog ANTI JOIN taken USING (asset)
