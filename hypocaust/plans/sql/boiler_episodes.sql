WITH seconds AS (
    SELECT
        hub, epoch,
        if(bool_or(value = 2), 'overflow', if(bool_or(value = 1), 'on', 'off'))
            AS state
    FROM {{valid_readings}} WHERE sensor = 'rx000B02' GROUP BY hub, epoch
),
stretches AS (
    SELECT
        hub, min(epoch) AS first_epoch, max(epoch) AS last_epoch, state, count(*) AS length_seconds
    FROM (
        SELECT *, epoch - row_number() OVER (PARTITION BY hub, state ORDER BY epoch) AS stretch
        FROM seconds WHERE state <> 'off'
    )
    GROUP BY hub, state, stretch
)
SELECT s.*, b.state AS state_before, a.state AS state_after
FROM stretches s
LEFT JOIN seconds b ON b.hub = s.hub AND b.epoch = s.first_epoch - 1
LEFT JOIN seconds a ON a.hub = s.hub AND a.epoch = s.last_epoch + 1
