SELECT
    hub, cluster_id, scenariokey, count(*) AS runs,
    TRY_CAST(sum(score) AS BIGINT) AS total_score,
    (sum(score) // count(*))::BIGINT AS mean_score,
    row_number() OVER (PARTITION BY hub, cluster_id ORDER BY mean_score, scenariokey) AS place
FROM {{assigned_runs}}
GROUP BY hub, cluster_id, scenariokey
