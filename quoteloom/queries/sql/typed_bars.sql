-- Bronze by calendar day, with trimmed codes and null for NaN.
SELECT trim(asset, ' ') AS asset, date::DATE AS date, trim(ticker, ' ') AS ticker,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       if(isnan(adj_close), NULL, adj_close) AS adj_close, volume
FROM bronze_prices
