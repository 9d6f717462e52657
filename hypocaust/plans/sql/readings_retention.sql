WITH windows AS (
    SELECT hub, start_epoch FROM {{open_runs}}
    UNION SELECT hub, start_epoch FROM {{valid_entries}}
),
judged AS (
    SELECT
        s.hub, make_timestamp(epoch * 1000000)::DATE AS reading_date,
        epoch >= 1709291100 - 172800 AS is_recent,
        coalesce(tick < start_epoch + 3600, false) AS is_held
    FROM {{valid_readings}} s
    ASOF LEFT JOIN windows w ON s.hub = w.hub AND s.tick >= w.start_epoch
)
SELECT
    hub, reading_date, count(*) FILTER (is_recent) AS recent,
    count(*) FILTER (NOT is_recent AND is_held) AS needed,
    count(*) FILTER (NOT is_recent AND NOT is_held) AS archived
FROM judged GROUP BY ALL
