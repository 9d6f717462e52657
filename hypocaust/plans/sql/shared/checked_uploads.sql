-- Each distinct upload, with whether its key is well formed and its value as a number.
SELECT DISTINCT
    *,
    regexp_full_match(rowkey, '[0-9a-f]{8}_[0-9A-Za-z]{8}_[0-9]{10}_[0-9]{7}') AS well_formed,
    TRY_CAST(regexp_extract(cd, '^[+-]?[0-9]+$') AS INTEGER) AS value
FROM sensor_values
