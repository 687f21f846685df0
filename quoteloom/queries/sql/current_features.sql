-- uses: asset_features
FROM asset_features QUALIFY reference_date = max(reference_date) OVER ()
