-- uses: landed_bars, load_steps
WITH counted AS (
    SELECT run_date, asset, mark_after, mark_after IS DISTINCT FROM mark_before AS moved,
           count(is_sound) AS fetched_rows,
           count(is_sound) FILTER (mark_before IS NULL OR date > mark_before) AS new_rows
    FROM load_steps LEFT JOIN landed_bars USING (run_date, asset)
    GROUP BY ALL
)
SELECT run_date, asset, fetched_rows, fetched_rows - new_rows AS ignored_rows,
       if(moved, 0, new_rows) AS rejected_rows, if(moved, new_rows, 0) AS written_rows,
       CASE WHEN fetched_rows = 0 THEN 'no_data' WHEN new_rows = 0 THEN 'nothing_new'
            WHEN moved THEN 'written' ELSE 'rejected' END AS outcome,
       mark_after
FROM counted
