WITH winners AS (FROM {{best_per_cluster}})
SELECT
    c.hub || '_8290708899_' || c.scenario_id AS new_key,
    row_number() OVER (
        PARTITION BY new_key ORDER BY mean_score NULLS LAST, cluster_id, version_epoch DESC
    ) AS precedence,
    c.rowkey AS source_key,
    cluster_id,
    coalesce(mean_score, (SELECT max(alt_score) FROM winners a WHERE a.hub = c.hub)) AS score,
    coalesce(w.outtempdif, c.outtempdif) AS outtempdif,
    coalesce(w.tempdif, c.tempdif) AS tempdif
FROM {{valid_catalog}} c LEFT JOIN winners w ON w.hub = c.hub AND w.scenariokey = c.rowkey
