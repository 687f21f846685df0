-- uses: grown_bronze
SELECT 1 AS edition, * FROM ({{layer_months}})
UNION ALL
SELECT 2, * FROM (WITH bronze_prices AS (FROM grown_bronze) FROM ({{layer_months}}))
