-- uses: typed_bars, conflicting_duplicates
WITH candidates AS (
    SELECT *, count(*) OVER (PARTITION BY asset, date) AS rivals
    FROM (SELECT DISTINCT * FROM typed_bars)
    WHERE open <> 0 OR high <> 0 OR low <> 0 OR close <= 0 OR volume <> 0
), counts(rule, rule_order, violations) AS (
    SELECT 'conflicting_keys', 1, count(*) FROM conflicting_duplicates
    UNION ALL SELECT 'duplicate_key', 2, count(*) FROM candidates WHERE rivals > 1
    UNION ALL SELECT 'missing_metadata', 3, count(*) FROM candidates
        WHERE ticker IS NULL OR asset NOT IN (SELECT asset FROM asset_catalog)
    UNION ALL SELECT 'null_date', 4, count(*) FROM candidates WHERE date IS NULL
    UNION ALL SELECT 'null_price', 5, count(*) FROM candidates
        WHERE open + high + low + close + adj_close IS NULL
    UNION ALL SELECT 'negative_value', 6, count(*) FROM candidates
        WHERE least(open, high, low, close, adj_close, volume) < 0
    UNION ALL SELECT 'price_range', 7, count(*) FROM candidates
        WHERE open + high + low + close IS NULL
           OR low > least(open, close) + 0.001 OR greatest(open, close) > high + 0.001
)
SELECT *, rule_order IS NOT DISTINCT FROM min(rule_order) FILTER (violations > 0) OVER ()
              AS is_first_failure
FROM counts
