WITH gaps AS (
    SELECT
        hub, sensor, epoch AS last_before,
        lead(epoch) OVER (PARTITION BY hub, sensor ORDER BY epoch) AS first_after
    FROM {{valid_readings}} WHERE sensor IN ('rx000A04', 'rx000B02')
    QUALIFY first_after - last_before > 1800
)
SELECT g.*, first_after - last_before AS gap_seconds, count(r.rowkey) AS runs_started
FROM gaps g
LEFT JOIN {{open_runs}} r
    ON r.hub = g.hub AND start_epoch > last_before AND start_epoch < first_after
GROUP BY ALL
