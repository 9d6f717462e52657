SELECT
    hub, cluster_id, scenariokey, mean_score, runs,
    floor(outtempdif + 0.5)::BIGINT AS outtempdif, floor(tempdif + 0.5)::BIGINT AS tempdif,
    TRY_CAST(max(mean_score::HUGEINT) OVER (PARTITION BY hub) + 10 AS BIGINT) AS alt_score
FROM {{scenario_cluster_means}} JOIN preset_centres USING (cluster_id)
WHERE place = 1
