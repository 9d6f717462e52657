SELECT
    sender, make_timestamp(seen) AS last_seen, make_timestamp(back) AS back_at,
    (coalesce(back, clock) - seen) // 1000000 AS silent_seconds
FROM (
    SELECT
        *, lead(seen) OVER (PARTITION BY sender ORDER BY seen) AS back, max(seen) OVER () AS clock
    FROM (SELECT DISTINCT sender, epoch_us(written_at) AS seen FROM sensor_values)
)
WHERE coalesce(back, clock) - seen > 3600000000
