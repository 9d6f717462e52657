WITH weighted AS (
    SELECT
        unnest(['base', 'switching', 'burning', 'deviation', 'overflow', 'waiting']) AS weighting,
        hub, scenario_id,
        score + unnest([0, switching, burning, deviation, overflow, time_to_target]) AS score
    FROM {{new_scores}} WHERE scenario_id IS NOT NULL
),
best AS (
    SELECT
        weighting, hub, scenario_id,
        (sum(score) // count(*))::BIGINT AS mean_score, count(*) AS runs
    FROM weighted GROUP BY weighting, hub, scenario_id
    QUALIFY row_number() OVER (PARTITION BY weighting, hub ORDER BY mean_score, scenario_id) = 1
)
SELECT b.*, b.scenario_id <> base.scenario_id AS differs
FROM best b JOIN best base ON base.hub = b.hub AND base.weighting = 'base'
