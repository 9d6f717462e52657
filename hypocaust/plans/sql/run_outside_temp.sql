SELECT
    r.rowkey, r.location_id,
    CASE WHEN o.epoch >= start_epoch - 10800 THEN o.epoch END AS observed_epoch,
    CASE WHEN o.epoch >= start_epoch - 10800 THEN o.value END AS curt,
    settemp::BIGINT * 10 - curt AS derived_outtempdif,
    outtempdif - derived_outtempdif AS mismatch
FROM (FROM {{valid_runs}} LEFT JOIN hubs USING (hub)) r
ASOF LEFT JOIN (SELECT location_id, epoch, curt AS value FROM {{weather_ingest}}) o
    ON o.location_id = r.location_id AND o.epoch <= r.start_epoch
