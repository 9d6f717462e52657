SELECT
    *,
    CASE greatest(switching, burning, deviation, overflow, waiting)
        WHEN switching THEN 'switching' WHEN burning THEN 'burning'
        WHEN deviation THEN 'deviation' WHEN overflow THEN 'overflow' ELSE 'waiting'
    END AS main_penalty
FROM (
    SELECT
        cluster_id, scenario_id, count(*) AS runs,
        avg(switching) AS switching, avg(burning) AS burning, avg(deviation) AS deviation,
        avg(overflow) AS overflow, avg(time_to_target) AS waiting, avg(score) AS mean_score
    FROM {{new_scores}} JOIN {{cluster_assign}} USING (rowkey)
    WHERE scenario_id IS NOT NULL
    GROUP BY ALL
)
