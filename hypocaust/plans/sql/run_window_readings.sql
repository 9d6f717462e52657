SELECT run_key, rowkey AS reading_key, sensor, offset_seconds, value FROM {{window_readings}}
