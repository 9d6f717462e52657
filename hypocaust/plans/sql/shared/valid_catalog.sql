-- Catalogue rows with a well-formed key, their cells decoded.
SELECT
    rowkey[1:8] AS hub,
    rowkey[21:27] AS scenario_id,
    rowkey,
    9999999999 - TRY_CAST(rowkey[10:19] AS BIGINT) AS version_epoch,
    grp,
    TRY_CAST(regexp_extract(score, '^[+-]?[0-9]+$') AS BIGINT) AS score,
    TRY_CAST(regexp_extract(outtempdif, '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS outtempdif,
    TRY_CAST(regexp_extract(tempdif, '^[+-]?[0-9]+$') AS INTEGER)::BIGINT AS tempdif,
    TRY_CAST(regexp_extract(iepoch, '^[+-]?[0-9]+$') AS BIGINT) AS iepoch,
    run0, run1, run2, run3, run4, run5
FROM scenario_catalog
WHERE regexp_full_match(rowkey, '[0-9a-f]{8}_[0-9]{10}_[0-9]{7}')
