WITH assigned AS (FROM {{assigned_runs}}),
distances AS (
    SELECT *, abs(score::HUGEINT - median_score) AS distance
    FROM assigned JOIN (
        SELECT hub, cluster_id, list(score ORDER BY score)[(count(*) + 1) // 2] AS median_score
        FROM assigned GROUP BY hub, cluster_id HAVING count(*) >= 10
    ) USING (hub, cluster_id)
)
SELECT rowkey, cluster_id, score, median_score, spread::BIGINT AS spread
FROM distances JOIN (
    SELECT hub, cluster_id, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS spread
    FROM distances GROUP BY hub, cluster_id
) USING (hub, cluster_id)
WHERE spread > 0 AND distance > 10 * spread
