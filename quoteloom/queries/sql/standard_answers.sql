-- What a snapshot, a history and a drop request with default settings get for each watched code.
WITH asset_requests AS (
    SELECT upper(asset) AS request_id, upper(asset) AS assets,
           unnest(['snapshot', 'history', 'drop']) AS tool,
           NULL::INT AS window_days, NULL::DOUBLE AS threshold_pct
    FROM asset_catalog
)
SELECT request_id AS code, s.error_code, s.reference_date, s.rank_position, s.score,
       s.eligibility_status, h.observations, h.period_return, d.drop_detected
FROM ({{snapshot_requests}}) s
JOIN ({{history_requests}}) h USING (request_id)
JOIN ({{drop_requests}}) d USING (request_id)
