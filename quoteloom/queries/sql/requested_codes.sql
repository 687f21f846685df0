-- One row per request, or per item of a comparison, with the asset that it resolves to.
-- uses: latest_recommendations
WITH listed AS (
    SELECT DISTINCT request_id, tool, window_days, threshold_pct,
           [upper(regexp_replace(item, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
            FOR item IN if(tool = 'compare', string_split(assets, ','), [coalesce(assets, '')])]
               AS typed
    FROM asset_requests
), items AS (
    SELECT * EXCLUDE (typed, codes), generate_subscripts(codes, 1)::INT AS item_no,
           unnest(codes) AS code
    FROM (SELECT *, [x FOR x IN typed IF x <> '' OR tool <> 'compare'] AS codes FROM listed)
), best AS (
    SELECT upper(asset) AS code, arg_min(asset, rank_position) AS asset
    FROM latest_recommendations
    GROUP BY upper(asset)
)
SELECT *,
       CASE WHEN code NOT IN (SELECT upper(asset) FROM asset_catalog) THEN 'asset_not_monitored'
            WHEN asset IS NULL THEN 'asset_without_gold_data' END AS error_code
FROM items LEFT JOIN best USING (code)
