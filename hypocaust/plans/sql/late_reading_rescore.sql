SELECT
    rowkey, poll_epoch, late_readings,
    max(score) FILTER (basis = 'poll') AS score_at_poll,
    max(score) FILTER (basis = 'all') AS score_now,
    score_now - score_at_poll AS score_change
FROM {{scores_by_basis}}
JOIN (
    SELECT run_key AS rowkey, count(*) AS late_readings
    FROM {{window_readings}} WHERE is_late GROUP BY ALL
) USING (rowkey)
GROUP BY rowkey, poll_epoch, late_readings
