-- uses: judged_bars
SELECT asset, asset_type IS NOT NULL AS in_catalog,
       sum(copies)::BIGINT AS bronze_rows,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (fate = 'conflict') AS conflict_rows,
       count(*) FILTER (fate = 'placeholder') AS placeholder_rows,
       count(*) FILTER (fate = 'uncatalogued') AS uncatalogued_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'clean') AS clean_rows
FROM judged_bars
GROUP BY ALL
