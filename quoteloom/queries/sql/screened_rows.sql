-- The latest rows that pass each saved screen.
-- uses: latest_recommendations
SELECT screen_id, r.*
FROM saved_screens
JOIN latest_recommendations r
    ON (asset_types IS NULL OR list_contains(asset_types, asset_type))
   AND (show_ineligible OR eligibility_status = 'eligible')
