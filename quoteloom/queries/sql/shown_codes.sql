-- How each code of the latest ranking is shown: by its label, or else as capitalised words.
-- uses: latest_recommendations
SELECT code,
       coalesce(
           label,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(code, '_')], ' ')
       ) AS shown
FROM (
    SELECT DISTINCT unnest([eligibility_status, ranking_bucket, primary_signal, secondary_signal,
                            momentum_bucket, risk_bucket]) AS code
    FROM latest_recommendations
)
LEFT JOIN code_labels USING (code)
