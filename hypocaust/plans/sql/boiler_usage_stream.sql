WITH hours AS (
    SELECT hub, epoch // 3600 * 3600 AS hour_epoch, count(*) FILTER (value = 1) AS on_seconds
    FROM {{valid_readings}} WHERE sensor = 'rx000B02' GROUP BY ALL
)
SELECT
    h.*,
    coalesce(sum(switches), 0)::BIGINT AS switches, coalesce(sum(overflows), 0)::BIGINT AS overflows
FROM hours h
LEFT JOIN {{boiler_switch_events}} s ON s.hub = h.hub AND s.epoch // 3600 * 3600 = hour_epoch
GROUP BY h.hub, hour_epoch, on_seconds
