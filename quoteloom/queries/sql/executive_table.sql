-- uses: latest_recommendations, readable_rankings
SELECT readable_rankings.*
FROM readable_rankings JOIN latest_recommendations USING (asset)
WHERE eligibility_status = 'eligible'
