WITH stored AS MATERIALIZED (FROM {{valid_runs}}),
reopened AS MATERIALIZED (
    SELECT * REPLACE (NULL::VARCHAR AS score) FROM scenario_runs
    WHERE rowkey IN (SELECT rowkey FROM {{valid_entries}} WHERE is_due)
),
-- Due runs are scored even if they have a score, so they stand in for the runs table here.
rescored AS (WITH scenario_runs AS (FROM reopened) FROM {{run_score}})
SELECT
    q.rowkey,
    CASE WHEN NOT is_due THEN 'not_due' ELSE coalesce(s.outcome, 'no_run') END AS outcome,
    coalesce(s.score, r.score) AS score,
    s.score IS NULL AS in_queue,
    CASE WHEN in_queue THEN if(is_due, 'running', cd) END AS cd,
    CASE WHEN in_queue THEN if(is_due, '1709291100', vepoch) END AS vepoch
FROM {{valid_entries}} q
LEFT JOIN stored r ON r.rowkey = q.rowkey
LEFT JOIN rescored s ON s.rowkey = q.rowkey
