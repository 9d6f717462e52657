WITH changes AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
    FROM cell_changes
    WHERE regexp_full_match(rowkey, '([0-9a-f]{8}_[0-9]{10}_){2}[0-9]{7}')
),
queued AS (
    SELECT *, min(changed_at) FILTER (
        store = 'run_queue' AND op = 'put' AND qualifier = 'cd'
        AND regexp_matches(cell, '[Tt][Bb][Cc]')
    ) OVER (PARTITION BY rowkey) AS queued_at
    FROM changes
    QUALIFY changed_at >= queued_at
),
scored AS (
    SELECT *, min(changed_at) FILTER (
        store = 'scenario_runs' AND op = 'put' AND qualifier = 'score'
        AND TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL
    ) OVER (PARTITION BY rowkey) AS scored_at,
    store = 'run_queue' AND op = 'put' AND qualifier = 'cd' AND cell = 'running' AS is_claim
    FROM queued
)
SELECT
    rowkey, queued_at,
    count(*) FILTER (is_claim) AS claims,
    min(changed_at) FILTER (is_claim) AS claimed_at,
    scored_at,
    min(changed_at) FILTER (store = 'run_queue' AND op = 'delete' AND changed_at >= scored_at)
        AS removed_at,
    epoch_us(scored_at) // 1000000 - (9999999999 - rowkey[10:19]::BIGINT + 3600) AS latency_seconds
FROM scored
GROUP BY rowkey, queued_at, scored_at
