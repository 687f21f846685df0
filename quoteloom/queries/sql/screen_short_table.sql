-- uses: screened_rows, shown_codes
SELECT screen_id, rank_position, asset, printf('%.2f', score) AS score_text,
       (SELECT shown FROM shown_codes WHERE code = eligibility_status) AS eligibility_label,
       (SELECT shown FROM shown_codes WHERE code = ranking_bucket) AS bucket_label
FROM screened_rows
