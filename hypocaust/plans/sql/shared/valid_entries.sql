-- Queue entries with a well-formed key, and what their cells mean at the time of the snapshot.
SELECT
    *,
    rowkey[1:8] AS hub,
    9999999999 - TRY_CAST(rowkey[10:19] AS BIGINT) AS start_epoch,
    TRY_CAST(regexp_extract(vepoch, '^[+-]?[0-9]+$') AS BIGINT) AS claim_epoch,
    coalesce(regexp_matches(cd, '[Tt][Bb][Cc]'), true) AS waits,
    coalesce(regexp_full_match(cd, '[Rr][Uu][Nn][Nn][Ii][Nn][Gg]'), false) AS is_running,
    waits AND start_epoch < 1709291100 - 3600 AS is_due
FROM run_queue
WHERE regexp_full_match(rowkey, '([0-9a-f]{8}_[0-9]{10}_){2}[0-9]{7}')
