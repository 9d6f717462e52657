WITH cells AS (
    SELECT
        'sensor_values' AS store, rowkey, well_formed,
        'cd' AS field, cd AS raw_text, value IS NULL AS undecoded
    FROM {{checked_uploads}}
    UNION ALL
    SELECT
        'scenario_runs', r.rowkey, v.rowkey IS NOT NULL,
        unnest(['scenariokey', 'settemp', 'outtempdif', 'tempdif', 'score']),
        unnest([r.scenariokey, r.settemp, r.outtempdif, r.tempdif, r.score]),
        unnest([v.version_epoch, v.settemp, v.outtempdif, v.tempdif, v.score]) IS NULL
    FROM scenario_runs r LEFT JOIN {{valid_runs}} v ON v.rowkey = r.rowkey
    UNION ALL
    SELECT 'run_queue', r.rowkey, v.rowkey IS NOT NULL, 'vepoch', r.vepoch, claim_epoch IS NULL
    FROM run_queue r LEFT JOIN {{valid_entries}} v ON v.rowkey = r.rowkey
    UNION ALL
    SELECT
        'scenario_catalog', r.rowkey, v.rowkey IS NOT NULL,
        unnest(['score', 'outtempdif', 'tempdif', 'iepoch']),
        unnest([r.score, r.outtempdif, r.tempdif, r.iepoch]),
        unnest([v.score, v.outtempdif, v.tempdif, v.iepoch]) IS NULL
    FROM scenario_catalog r LEFT JOIN {{valid_catalog}} v ON v.rowkey = r.rowkey
)
SELECT DISTINCT store, rowkey, 'rowkey' AS field, 'bad_key' AS reason, NULL::VARCHAR AS raw_text
FROM cells WHERE NOT well_formed
UNION ALL
SELECT
    store, rowkey, field,
    CASE
        WHEN raw_text IS NULL THEN 'missing'
        WHEN field = 'scenariokey' THEN 'bad_key'
        ELSE 'not_a_number'
    END,
    raw_text
FROM cells
WHERE well_formed AND undecoded
    AND NOT (raw_text IS NULL AND (field = 'vepoch' OR store = 'scenario_runs' AND field = 'score'))
