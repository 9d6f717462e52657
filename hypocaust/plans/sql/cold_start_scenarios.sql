WITH assigned AS (FROM {{assigned_runs}} LEFT JOIN hubs USING (hub)),
advice AS (
    SELECT
        if(grouping(location_id) = 1, 'fleet', 'location') AS basis,
        location_id, cluster_id, scenario_id,
        (sum(score) // count(*))::BIGINT AS mean_score, count(*) AS runs
    FROM assigned GROUP BY cluster_id, scenario_id, ROLLUP (location_id)
)
SELECT
    hub, g.cluster_id, coalesce(a.basis, 'none') AS basis, scenario_id, mean_score,
    coalesce(runs, 0) AS runs
FROM (FROM (FROM hubs, preset_centres) ANTI JOIN assigned USING (hub, cluster_id)) g
LEFT JOIN advice a
    ON a.cluster_id = g.cluster_id AND (a.basis = 'fleet' OR a.location_id = g.location_id)
QUALIFY row_number() OVER (
    PARTITION BY hub, g.cluster_id ORDER BY a.basis = 'fleet', mean_score, scenario_id
) = 1
