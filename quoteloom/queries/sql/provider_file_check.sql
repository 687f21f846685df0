-- uses: opened_files, provider_file_load
WITH faults AS (
    SELECT file_id,
           CASE WHEN date IS NULL THEN 1
                WHEN open + high + low + close + adj_close + volume IS NULL THEN 2
                WHEN count(*) OVER (PARTITION BY file_id, date) > 1 THEN 3
                WHEN least(open, high, low, close, adj_close) < 0 THEN 4
                WHEN volume < 0 THEN 5
                WHEN low > least(open, close) + 0.001 OR greatest(open, close) > high + 0.001 THEN 6
                END AS fault
    FROM provider_file_load
), first_faults AS (
    SELECT file_id, fault, count(*) AS bad_rows
    FROM faults
    WHERE fault IS NOT NULL
    GROUP BY file_id, fault
    QUALIFY fault = min(fault) OVER (PARTITION BY file_id)
)
SELECT file_id, ticker, len(data_lines) AS data_rows,
       CASE WHEN asset IS NULL THEN 'unknown_ticker'
            WHEN data_rows = 0 THEN 'empty'
            WHEN NOT has_columns THEN 'missing_columns'
            WHEN fault IS NULL THEN 'ok'
            ELSE ['bad_date', 'null_value', 'duplicate_date',
                  'negative_price', 'negative_volume', 'price_range'][fault] END AS verdict,
       coalesce(bad_rows, 0) AS bad_rows
FROM opened_files LEFT JOIN first_faults USING (file_id)
