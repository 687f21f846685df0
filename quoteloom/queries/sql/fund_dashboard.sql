-- uses: latest_recommendations, readable_rankings, shown_codes, headline_figures, market_overview
WITH passing AS (
    SELECT *, (row_number() OVER (ORDER BY rank_position))::INT AS place
    FROM latest_recommendations
    WHERE asset_type IN ('fii', 'etf')
)
SELECT r.*,
       coalesce(printf('%.2f%%', distance_to_ma20 * 100), '-') AS distance_to_ma20_text,
       coalesce(printf('%.2f%%', distance_to_ma90 * 100), '-') AS distance_to_ma90_text,
       (SELECT shown FROM shown_codes WHERE code = eligibility_status) AS eligibility_label,
       if(place <= 5, place, NULL) AS card_no, place = 1 AS is_selected,
       (SELECT count(*) FROM asset_features WHERE asset = p.asset AND place = 1)
           AS price_history_rows,
       (SELECT count(*) FROM ranking_snapshot WHERE asset = p.asset AND place = 1)
           AS ranking_history_rows,
       (SELECT top_pick_asset FROM headline_figures) AS top_pick_asset,
       (SELECT count(*) FROM market_overview) AS overview_rows
FROM readable_rankings r JOIN passing p USING (asset)
