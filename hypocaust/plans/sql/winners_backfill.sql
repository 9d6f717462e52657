WITH counted AS (
    SELECT *, (start_epoch + 3600 + 86400 - 40200) // 86400 * 86400 + 40200 AS counts_from
    FROM {{assigned_runs}}
),
winners AS (
    SELECT
        d.hub, d.cluster_id, refresh_epoch, scenariokey,
        (sum(score) // count(*))::BIGINT AS mean_score,
        (sum(count(*)) OVER refresh)::BIGINT AS runs_so_far
    FROM (SELECT DISTINCT hub, cluster_id, counts_from AS refresh_epoch FROM counted) d
    JOIN counted r ON r.hub = d.hub AND r.cluster_id = d.cluster_id AND counts_from <= refresh_epoch
    GROUP BY d.hub, d.cluster_id, refresh_epoch, scenariokey
    WINDOW refresh AS (PARTITION BY d.hub, d.cluster_id, refresh_epoch)
    QUALIFY row_number() OVER (refresh ORDER BY mean_score, scenariokey) = 1
)
SELECT *, scenariokey IS DISTINCT FROM lag(scenariokey) OVER history AS winner_changed
FROM winners
WINDOW history AS (PARTITION BY hub, cluster_id ORDER BY refresh_epoch)
