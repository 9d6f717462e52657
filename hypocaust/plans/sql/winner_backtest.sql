WITH assigned AS (FROM {{assigned_runs}}),
winners AS (
    SELECT hub, cluster_id, scenario_id, (sum(score) // count(*))::BIGINT AS earlier_mean
    FROM assigned WHERE start_epoch < 1706745600 GROUP BY hub, cluster_id, scenario_id
    QUALIFY row_number() OVER (PARTITION BY hub, cluster_id ORDER BY earlier_mean, scenario_id) = 1
)
SELECT
    hub, cluster_id, w.scenario_id, earlier_mean,
    count(*) FILTER (r.scenario_id = w.scenario_id) AS winner_runs,
    avg(score) FILTER (r.scenario_id = w.scenario_id) AS winner_mean,
    count(*) FILTER (r.scenario_id <> w.scenario_id) AS other_runs,
    avg(score) FILTER (r.scenario_id <> w.scenario_id) AS other_mean,
    winner_mean < other_mean AS held
FROM winners w LEFT JOIN (FROM assigned WHERE start_epoch >= 1706745600) r USING (hub, cluster_id)
GROUP BY hub, cluster_id, w.scenario_id, earlier_mean
