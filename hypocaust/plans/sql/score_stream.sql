SELECT rowkey, poll_epoch, outcome, peak, on_seconds, switches, score
FROM {{scores_by_basis}}
WHERE basis = 'poll'
    AND rowkey IN (SELECT rowkey FROM {{valid_entries}} WHERE waits)
    AND poll_epoch * 1000000 < (SELECT max(epoch_us(written_at)) FROM sensor_values)
