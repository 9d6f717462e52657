WITH catalog AS (FROM {{valid_catalog}}),
items AS (
    SELECT hub, true AS is_listed FROM hubs
    UNION ALL BY NAME SELECT hub, sensor FROM {{valid_readings}}
    UNION ALL BY NAME SELECT hub, version_epoch FROM catalog
    UNION ALL BY NAME
    SELECT
        v.hub, c.rowkey IS NULL AS dangles,
        r.scenariokey IS DISTINCT FROM right(r.rowkey, 27) AS differs
    FROM scenario_runs r
    JOIN {{valid_runs}} v ON v.rowkey = r.rowkey
    LEFT JOIN catalog c ON c.rowkey = r.scenariokey
)
SELECT
    hub, count(is_listed) > 0 AS listed,
    count(sensor) AS readings, count(DISTINCT sensor) AS sensors,
    count(dangles) AS runs,
    count(*) FILTER (dangles) AS dangling_runs, count(*) FILTER (differs) AS mismatched_runs,
    count(DISTINCT version_epoch) AS versions
FROM items
GROUP BY hub
