-- uses: typed_bars
SELECT asset, date, max(close) FILTER (is_placeholder) AS close,
       count(*) FILTER (is_placeholder) AS placeholder_rows,
       count(*) - placeholder_rows AS other_rows
FROM (
    SELECT *, open = 0 AND high = 0 AND low = 0 AND close > 0 AND coalesce(volume, 0) = 0
                  AS is_placeholder
    FROM typed_bars
)
GROUP BY asset, date
HAVING placeholder_rows > 0
