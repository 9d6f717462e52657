SELECT
    hub, cluster_id, scenario_id, (sum(score) // count(*))::BIGINT AS mean_score, count(*) AS runs,
    (sum(count(*)) OVER (PARTITION BY hub, cluster_id))::BIGINT AS all_runs
FROM {{assigned_runs}}
GROUP BY hub, cluster_id, scenario_id
QUALIFY row_number() OVER (PARTITION BY hub, cluster_id ORDER BY mean_score, scenario_id) = 1
