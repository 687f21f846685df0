-- Each ticker's nth usable file stands in for its response in the nth collection run.
-- uses: provider_file_load
WITH provider_bars AS (
    SELECT *, true AS has_adj_close,
           DATE '2000-01-01'
               + (dense_rank() OVER (PARTITION BY ticker ORDER BY fetched_at, file_id))::INT AS run_date
    FROM provider_file_load JOIN provider_files USING (file_id, ticker)
)
SELECT file_id, row_no, appended.* EXCLUDE (run_date)
FROM ({{bronze_ingest}}) appended JOIN provider_bars USING (run_date, ticker, date)
