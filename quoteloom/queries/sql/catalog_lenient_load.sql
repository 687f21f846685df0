-- uses: catalog_entries
SELECT upper(fields[1]) AS asset, fields[2] AS asset_type, fields[3] AS source,
       fields[4] AS ticker, line_no
FROM catalog_entries
WHERE len(fields) = 4
QUALIFY line_no = max(line_no) OVER (PARTITION BY upper(fields[1]))
