WITH spikes AS (
    SELECT *, lag(value) OVER series AS value_before, lead(value) OVER series AS value_after
    FROM {{valid_readings}} WHERE sensor = 'rx000A04'
    WINDOW series AS (PARTITION BY hub ORDER BY epoch, seq)
    QUALIFY epoch - lag(epoch) OVER series <= 900 AND lead(epoch) OVER series - epoch <= 900 AND (
        value::BIGINT - value_before > 500 AND value::BIGINT - value_after > 500
        OR value::BIGINT - value_before < -500 AND value::BIGINT - value_after < -500
    )
)
SELECT s.rowkey, value, value_before, value_after, count(r.rowkey) AS runs_hit
FROM spikes s
LEFT JOIN {{open_runs}} r ON r.hub = s.hub AND tick >= start_epoch AND tick < start_epoch + 3600
GROUP BY ALL
