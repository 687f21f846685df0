-- uses: opened_files
WITH lines AS (
    SELECT file_id, asset, ticker, names, generate_subscripts(data_lines, 1)::INT AS row_no,
           string_split(unnest(data_lines), ',') AS fields
    FROM opened_files
    WHERE asset IS NOT NULL AND has_columns
), parsed AS (
    SELECT *, fields[list_position(names, 'Date')] AS moment,
           [if(regexp_full_match(x, '[+-]?[0-9.]+(e[+-]?\d+)?'), try_cast(x AS DOUBLE), NULL)
            FOR x IN fields] AS numbers
    FROM lines
)
SELECT file_id, row_no,
       CASE WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
                THEN try_cast(moment AS TIMESTAMP)
            WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_cast(moment AS TIMESTAMPTZ))) END AS date,
       numbers[list_position(names, 'Open')] AS open,
       numbers[list_position(names, 'High')] AS high,
       numbers[list_position(names, 'Low')] AS low,
       numbers[list_position(names, 'Close')] AS close,
       if(list_contains(names, 'Adj Close'), numbers[list_position(names, 'Adj Close')], close)
           AS adj_close,
       round_even(numbers[list_position(names, 'Volume')], 0)::BIGINT AS volume,
       asset, ticker
FROM parsed
