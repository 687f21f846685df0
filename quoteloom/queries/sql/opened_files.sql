-- Each downloaded file's column names and data lines.
WITH split AS (
    SELECT file_id, ticker,
           [line FOR line IN regexp_split_to_array(coalesce(content, ''), '\r?\n') IF line <> '']
               AS lines,
           string_split(lines[1], ',') AS header
    FROM provider_files
)
SELECT file_id, ticker, asset,
       if(header[1] = 'Price', ['Date'] || header[2:], header) AS names,
       if(header[1] = 'Price', lines[4:], lines[2:]) AS data_lines,
       list_has_all(names, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) AS has_columns
FROM split LEFT JOIN asset_catalog USING (ticker)
