WITH entries AS (FROM {{valid_entries}}),
items AS (
    SELECT
        hub, start_epoch,
        CASE
            WHEN is_due THEN 'due'
            WHEN waits THEN 'too_young'
            WHEN is_running AND claim_epoch >= 1709291100 - 3600 THEN 'running'
            WHEN is_running THEN 'stuck'
            ELSE 'other_status'
        END AS kind
    FROM entries
    UNION ALL SELECT hub, start_epoch, 'orphan' FROM entries ANTI JOIN scenario_runs USING (rowkey)
    UNION ALL
    SELECT hub, start_epoch, 'unqueued' FROM {{open_runs}} ANTI JOIN entries USING (rowkey)
)
SELECT
    hub,
    count(*) FILTER (kind = 'due') AS due,
    count(*) FILTER (kind = 'too_young') AS too_young,
    count(*) FILTER (kind = 'running') AS running,
    count(*) FILTER (kind = 'stuck') AS stuck,
    count(*) FILTER (kind = 'other_status') AS other_status,
    count(*) FILTER (kind = 'orphan') AS orphans,
    count(*) FILTER (kind = 'unqueued') AS unqueued,
    1709291100 - min(start_epoch) FILTER (kind = 'due') AS oldest_due_age
FROM items
GROUP BY hub
