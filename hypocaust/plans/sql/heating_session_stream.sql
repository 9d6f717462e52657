WITH seconds AS (
    SELECT
        hub, epoch, count(*) AS readings,
        epoch - lag(epoch) OVER (PARTITION BY hub ORDER BY epoch) AS pause
    FROM {{valid_readings}}
    WHERE sensor = 'rx000B02' AND value = 1 AND written_us <= (epoch + 7200) * 1000000
    GROUP BY hub, epoch
)
SELECT hub, min(epoch) AS first_epoch, max(epoch) AS last_epoch, sum(readings)::BIGINT AS on_seconds
FROM (
    SELECT *, count(*) FILTER (pause > 900) OVER (PARTITION BY hub ORDER BY epoch) AS session
    FROM seconds
)
GROUP BY hub, session
