-- uses: bronze_checks
SELECT rule, (row_number() OVER (PARTITION BY rule ORDER BY asset, date NULLS FIRST))::INT
           AS sample_no,
       asset, date, count(*) AS violating_rows
FROM bronze_checks
WHERE is_broken
GROUP BY rule, asset, date
QUALIFY sample_no <= 5
