SELECT
    cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY mean_score, scenario_id))::INTEGER
        AS place,
    * EXCLUDE (cluster_id)
FROM (
    SELECT
        cluster_id, scenario_id, count(*) AS runs, count(DISTINCT hub) AS hubs,
        (sum(score) // count(*))::BIGINT AS mean_score,
        stddev_samp(score) / sqrt(count(*)) AS std_error
    FROM {{assigned_runs}} GROUP BY ALL HAVING runs >= 5
)
QUALIFY place <= 3
