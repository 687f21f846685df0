-- The stripped fields of every line that is neither blank nor a comment.
SELECT line_no,
       [regexp_replace(field, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        FOR field IN string_split(line, '|')] AS fields
FROM catalog_lines
WHERE NOT regexp_matches(line, '^[\s\v\x{85}\pZ]*(#|$)')
