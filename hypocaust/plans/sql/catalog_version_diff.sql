WITH catalog AS (FROM {{valid_catalog}}),
versions AS (
    SELECT
        hub, version_epoch,
        lag(version_epoch) OVER (PARTITION BY hub ORDER BY version_epoch) AS previous_epoch
    FROM catalog GROUP BY hub, version_epoch
),
earlier AS (
    SELECT c.* REPLACE (v.version_epoch AS version_epoch)
    FROM catalog c JOIN versions v ON v.hub = c.hub AND v.previous_epoch = c.version_epoch
)
SELECT
    hub, version_epoch, previous_epoch, count(n.rowkey) AS scenarios,
    count(*) FILTER (o.rowkey IS NULL) AS added,
    count(*) FILTER (n.rowkey IS NULL) AS dropped,
    count(n.rowkey || o.rowkey) FILTER (n.score IS DISTINCT FROM o.score) AS rescored,
    count(n.rowkey || o.rowkey) FILTER (
        n.outtempdif IS DISTINCT FROM o.outtempdif OR n.tempdif IS DISTINCT FROM o.tempdif
    ) AS moved,
    count(n.rowkey || o.rowkey) FILTER (n.grp IS DISTINCT FROM o.grp) AS regrouped
FROM catalog n
FULL JOIN earlier o USING (hub, version_epoch, scenario_id)
JOIN versions USING (hub, version_epoch)
GROUP BY ALL
