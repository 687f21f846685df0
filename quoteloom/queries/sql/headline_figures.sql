-- uses: latest_recommendations
SELECT reference_date AS latest_date, strftime(reference_date, '%d/%m/%Y') AS latest_date_text,
       count(*) FILTER (eligibility_status = 'eligible') AS eligible_asset_count,
       max(asset) FILTER (rank_position = 1) AS top_pick_asset,
       bool_or(is_top_pick) AS has_top_pick,
       list(DISTINCT asset_type ORDER BY asset_type) AS asset_types
FROM latest_recommendations
GROUP BY reference_date
