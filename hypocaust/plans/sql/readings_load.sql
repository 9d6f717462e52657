SELECT
    rowkey, hub, sensor, epoch,
    make_timestamp(epoch * 1000000) AS ts, ts::DATE AS reading_date, seq, value
FROM {{valid_readings}}
