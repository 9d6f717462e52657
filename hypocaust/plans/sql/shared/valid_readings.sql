-- Valid readings, copies once. A window holds a reading if it holds the reading's `tick`.
SELECT
    rowkey,
    rowkey[1:8] AS hub,
    rowkey[10:17] AS sensor,
    9999999999 - TRY_CAST(rowkey[19:28] AS BIGINT) AS epoch,
    rowkey[30:36] AS seq,
    epoch - (seq = '9999999')::INTEGER AS tick,
    value,
    epoch_us(written_at) AS written_us
FROM {{checked_uploads}}
WHERE well_formed AND value IS NOT NULL
