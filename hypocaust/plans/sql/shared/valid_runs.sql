-- Runs with a well-formed key, their cells decoded.
SELECT
    rowkey,
    rowkey[1:8] AS hub,
    9999999999 - TRY_CAST(rowkey[10:19] AS BIGINT) AS start_epoch,
    (start_epoch + 3600 - 300) // 3600 * 3600 + 3600 + 300 AS poll_epoch,
    named AS scenariokey,
    9999999999 - named[10:19]::BIGINT AS version_epoch,
    named[21:27] AS scenario_id,
    TRY_CAST(regexp_extract(settemp, '^[+-]?[0-9]+$') AS INTEGER) AS settemp,
    TRY_CAST(regexp_extract(outtempdif, '^[+-]?[0-9]+$') AS INTEGER) AS outtempdif,
    TRY_CAST(regexp_extract(tempdif, '^[+-]?[0-9]+$') AS INTEGER) AS tempdif,
    TRY_CAST(regexp_extract(score, '^[+-]?[0-9]+$') AS BIGINT) AS score
FROM (
    SELECT *, nullif(regexp_extract(scenariokey, '^[0-9a-f]{8}_[0-9]{10}_[0-9]{7}$'), '') AS named
    FROM scenario_runs
)
WHERE regexp_full_match(rowkey, '([0-9a-f]{8}_[0-9]{10}_){2}[0-9]{7}')
