-- uses: bronze_checks
WITH rules AS (
    SELECT unnest(names) AS rule, generate_subscripts(names, 1)::INT AS rule_order
    FROM (
        SELECT ['empty_table', 'null_date', 'null_open', 'null_high', 'null_low', 'null_close',
                'null_adj_close', 'null_volume', 'null_asset', 'null_ticker', 'duplicate_key',
                'negative_price', 'negative_volume', 'price_range'] AS names
    )
), counts AS (
    SELECT rule, count(*) FILTER (is_broken) AS violations FROM bronze_checks GROUP BY rule
    UNION ALL SELECT 'empty_table', (count(*) = 0)::BIGINT FROM bronze_prices
)
SELECT rule, rule_order, coalesce(violations, 0) AS violations,
       rule_order IS NOT DISTINCT FROM min(rule_order) FILTER (violations > 0) OVER ()
           AS is_first_failure
FROM rules LEFT JOIN counts USING (rule)
