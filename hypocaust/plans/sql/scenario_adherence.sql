WITH slots AS (
    SELECT
        r.rowkey, r.hub, slot::INTEGER AS slot, start_epoch + 600 * slot AS slot_start,
        [run0, run1, run2, run3, run4, run5][slot + 1] AS control
    FROM {{open_runs}} r JOIN {{valid_catalog}} c ON c.rowkey = r.scenariokey, range(6) six(slot)
)
SELECT
    slots.rowkey, slot,
    TRY_CAST(regexp_extract(control, '^[+-]?[0-9]+$') AS INTEGER)::BIGINT * 60 AS planned_seconds,
    count(DISTINCT epoch) AS reported_seconds,
    count(DISTINCT epoch) FILTER (value = 1) AS burnt_seconds,
    CASE WHEN reported_seconds > 0 THEN burnt_seconds - planned_seconds END AS deviation
FROM slots
LEFT JOIN (FROM {{valid_readings}} WHERE sensor = 'rx000B02') s
    ON s.hub = slots.hub AND epoch >= slot_start AND epoch < slot_start + 600
GROUP BY slots.rowkey, slot, control
