-- Every Bronze row against every rule about rows.
WITH checked AS (
    SELECT asset, date,
           date IS NULL AS null_date,
           coalesce(isnan(open), true) AS null_open,
           coalesce(isnan(high), true) AS null_high,
           coalesce(isnan(low), true) AS null_low,
           coalesce(isnan(close), true) AS null_close,
           coalesce(isnan(adj_close), true) AS null_adj_close,
           volume IS NULL AS null_volume,
           asset IS NULL AS null_asset, ticker IS NULL AS null_ticker,
           count(*) OVER (PARTITION BY asset, date) > 1 AS duplicate_key,
           coalesce(least(open, high, low, close, adj_close) < 0, false) AS negative_price,
           coalesce(volume < 0, false) AS negative_volume,
           null_open OR null_high OR null_low OR null_close
               OR low > least(open, close) + 0.001 OR greatest(open, close) > high + 0.001
               AS price_range
    FROM bronze_prices
)
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (asset, date)) INTO NAME rule VALUE is_broken)
