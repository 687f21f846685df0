-- The stored answers of three calls, less the version of Gold, which may be any text.
-- uses: grown_bronze
SELECT unnest([1, 2]) AS call_no, * FROM ({{standard_answers}})
UNION ALL
SELECT 3, * FROM (WITH bronze_prices AS (FROM grown_bronze) FROM ({{standard_answers}}))
