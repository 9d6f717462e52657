SELECT
    hub, make_timestamp(epoch * 1000000)::DATE AS start_date, count(*) AS starts,
    max(in_hour) AS peak_starts,
    first(epoch ORDER BY in_hour DESC, epoch) AS peak_epoch,
    min(next_epoch - epoch) AS min_interval
FROM (
    SELECT
        hub, epoch, lead(epoch) OVER series AS next_epoch,
        count(*) OVER (series RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS in_hour
    FROM {{boiler_switch_events}}
    WINDOW series AS (PARTITION BY hub ORDER BY epoch)
)
GROUP BY ALL
