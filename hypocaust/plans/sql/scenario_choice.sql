WITH catalog AS (FROM {{valid_catalog}}),
candidates AS (
    FROM catalog
    WHERE score IS NOT NULL AND outtempdif IS NOT NULL AND tempdif IS NOT NULL
    WINDOW version AS (PARTITION BY hub, version_epoch)
    QUALIFY score < max(score) OVER version OR min(score) OVER version = max(score) OVER version
)
SELECT
    r.rowkey, v.version_epoch, c.rowkey AS chosen_key,
    (r.outtempdif - c.outtempdif)::DOUBLE * (r.outtempdif - c.outtempdif)
        + (r.tempdif - c.tempdif)::DOUBLE * (r.tempdif - c.tempdif) AS squared_distance,
    CASE WHEN c.rowkey IS NOT NULL THEN r.scenario_id IS NOT DISTINCT FROM c.scenario_id END
        AS followed
FROM {{valid_runs}} r
ASOF LEFT JOIN (SELECT DISTINCT hub, version_epoch FROM catalog) v
    ON v.hub = r.hub AND v.version_epoch <= r.start_epoch
LEFT JOIN candidates c ON c.hub = v.hub AND c.version_epoch = v.version_epoch
WHERE r.outtempdif IS NOT NULL AND r.tempdif IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.rowkey ORDER BY squared_distance, c.score, c.rowkey) = 1
