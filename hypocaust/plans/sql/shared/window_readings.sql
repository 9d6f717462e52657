-- Every open run with each temperature and boiler reading in its window.
SELECT
    r.rowkey AS run_key, r.start_epoch, r.target, s.*,
    s.epoch - r.start_epoch AS offset_seconds,
    s.written_us > r.poll_epoch * 1000000 AS is_late
FROM {{open_runs}} r
JOIN {{valid_readings}} s
    ON s.hub = r.hub AND s.tick >= r.start_epoch AND s.tick < r.start_epoch + 3600
WHERE s.sensor IN ('rx000A04', 'rx000B02')
