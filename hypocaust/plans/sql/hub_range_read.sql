SELECT s.rowkey, sensor, epoch, value, r.rowkey AS run_key, settemp::BIGINT * 10 AS target
FROM {{valid_readings}} s
LEFT JOIN {{valid_runs}} r
    ON s.hub = r.hub AND s.tick >= r.start_epoch AND s.tick < r.start_epoch + 3600
WHERE s.hub = '18af3c89' AND tick >= 1706745600 AND tick < 1709287200
QUALIFY row_number() OVER (PARTITION BY s.rowkey ORDER BY start_epoch DESC, r.rowkey) = 1
