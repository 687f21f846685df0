-- uses: grown_bronze
WITH bronze_prices AS (FROM grown_bronze)
FROM ({{asset_features}})
QUALIFY reference_date = max(reference_date) OVER (PARTITION BY asset)
