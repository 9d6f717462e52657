WITH levels AS (
    SELECT
        hub, epoch, avg(value) AS level,
        least(lead(epoch) OVER (PARTITION BY hub ORDER BY epoch), epoch + 900) AS held_until
    FROM {{valid_readings}} WHERE sensor = 'rx000A04' GROUP BY hub, epoch
),
pieces AS (
    SELECT *, least(held_until, hour_epoch + 3600) - greatest(epoch, hour_epoch) AS held
    FROM (SELECT *, unnest(range(epoch // 3600 * 3600, held_until, 3600)) AS hour_epoch FROM levels)
)
SELECT
    hub, hour_epoch, sum(held)::BIGINT AS covered_seconds,
    sum(level * held) / sum(held) AS mean_temp, min(level) AS min_temp, max(level) AS max_temp
FROM pieces
GROUP BY ALL
