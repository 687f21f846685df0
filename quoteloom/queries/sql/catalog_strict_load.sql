-- uses: catalog_entries
WITH entries AS (
    SELECT line_no, if(len(fields) = 4, fields, NULL) AS four,
           CASE WHEN len(fields) <> 4 THEN 'field_count'
                WHEN list_contains(fields, '') THEN 'empty_field' END AS flaw
    FROM catalog_entries
)
SELECT line_no, four[1] AS asset, four[2] AS asset_type, four[3] AS source, four[4] AS ticker,
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN line_no > min(line_no) OVER (PARTITION BY flaw, four[1]) THEN 'duplicate_asset'
            WHEN line_no > min(line_no) OVER (PARTITION BY flaw, four[4]) THEN 'duplicate_ticker'
            END AS problem
FROM entries
