WITH noise AS (
    SELECT hub, cluster_id, scenariokey, var_samp(score) / count(*) AS variance
    FROM {{assigned_runs}} GROUP BY ALL
),
ranked AS (FROM {{scenario_cluster_means}} JOIN noise USING (hub, cluster_id, scenariokey))
SELECT
    hub, cluster_id, a.scenariokey AS winner_key, b.scenariokey AS runner_up_key,
    TRY_CAST(b.mean_score::HUGEINT - a.mean_score AS BIGINT) AS margin,
    (b.mean_score::HUGEINT - a.mean_score) / nullif(sqrt(a.variance + b.variance), 0) AS t_value
FROM ranked a JOIN ranked b USING (hub, cluster_id)
WHERE a.place = 1 AND b.place = 2
