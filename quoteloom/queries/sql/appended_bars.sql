-- uses: bronze_ingest
SELECT * EXCLUDE (run_date) FROM bronze_ingest
