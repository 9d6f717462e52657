WITH due AS MATERIALIZED (FROM {{hourly_scoring_cycle}} WHERE outcome != 'not_due')
SELECT
    rowkey, 1 AS write_order, 'run_queue' AS store, 'put' AS op, 'fd' AS family,
    'cd' AS qualifier, 'running' AS cell
FROM due
UNION ALL
SELECT rowkey, 2, 'run_queue', 'put', 'fd', 'vepoch', '1709291100' FROM due
UNION ALL
SELECT rowkey, 3, 'scenario_runs', 'put', 'fd', 'score', score::VARCHAR
FROM due WHERE outcome = 'scored'
UNION ALL
SELECT rowkey, 4, 'run_queue', 'delete', NULL, NULL, NULL FROM due WHERE outcome = 'scored'
