SELECT
    rowkey, outcome, target, peak, at_target, time_to_target, on_seconds, switches, overflows, score
FROM {{scores_by_basis}}
WHERE basis = 'all'
