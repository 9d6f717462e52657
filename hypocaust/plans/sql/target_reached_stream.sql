SELECT run_key AS rowkey, w.rowkey AS reading_key, value, offset_seconds AS reached_after
FROM {{window_readings}} w
WHERE sensor = 'rx000A04' AND value >= target
QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY epoch, seq) = 1
