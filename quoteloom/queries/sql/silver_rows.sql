-- Both Silver tables side by side.
-- uses: prices_clean, asset_daily_status
FROM prices_clean NATURAL JOIN asset_daily_status
