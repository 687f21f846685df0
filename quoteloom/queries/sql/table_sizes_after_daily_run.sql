-- uses: grown_bronze
WITH bronze_prices AS (FROM grown_bronze)
FROM ({{table_sizes}})
