-- The provider's bars, normalised, each with its asset if it has one and whether it is sound.
WITH normalised AS (
    SELECT run_date, ticker, make_timestamp(epoch_us(date)) AS date,
           if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
           if(isnan(adjusted), NULL, adjusted) AS adj_close, volume
    FROM (SELECT *, if(has_adj_close, adj_close, close) AS adjusted FROM provider_bars)
)
SELECT normalised.*, asset, source,
       coalesce(
           date IS NOT NULL
           AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND adj_close >= 0
           AND volume >= 0
           AND low <= least(open, close) + 0.001 AND greatest(open, close) <= high + 0.001,
           false
       ) AS is_sound
FROM normalised LEFT JOIN asset_catalog USING (ticker)
