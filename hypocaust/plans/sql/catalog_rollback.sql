WITH versions AS (
    SELECT hub, scenario_id, version_epoch, raw.*
    FROM {{valid_catalog}} JOIN scenario_catalog raw USING (rowkey)
    WHERE version_epoch < 1709291100
),
means AS (
    SELECT hub, version_epoch, (sum(score) // count(*))::BIGINT AS mean
    FROM {{scored_runs}} WHERE scenariokey[1:8] = hub GROUP BY ALL
),
rated AS (
    SELECT *, version_epoch = max(version_epoch) OVER (PARTITION BY hub) AS is_newest
    FROM (SELECT DISTINCT hub, version_epoch FROM versions)
    LEFT JOIN means USING (hub, version_epoch)
),
trend AS (
    SELECT
        hub, max(mean) FILTER (is_newest) AS newest_mean,
        arg_max(mean, version_epoch) FILTER (NOT is_newest) AS earlier_mean,
        max(version_epoch) FILTER (NOT is_newest AND mean IS NOT NULL) AS earlier_epoch
    FROM rated GROUP BY hub
),
judged AS (
    SELECT *, coalesce(newest_mean > earlier_mean AND version_epoch <= earlier_epoch, false) AS back
    FROM versions JOIN trend USING (hub)
)
SELECT
    hub, scenario_id, if(back, hub || '_8290708899_' || scenario_id, rowkey) AS rowkey,
    if(back, judged.rowkey, NULL) AS source_key, newest_mean, earlier_mean,
    grp, score, outtempdif, tempdif, if(back, '1709291100', iepoch) AS iepoch,
    run0, run1, run2, run3, run4, run5
FROM judged
QUALIFY row_number() OVER (PARTITION BY hub, scenario_id ORDER BY back DESC, version_epoch DESC) = 1
