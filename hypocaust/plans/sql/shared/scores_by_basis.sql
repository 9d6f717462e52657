-- Each open run scored three times: on `all` its readings, on those there at its `poll`,
-- and on those of its `own` time, before another run took over.
WITH bases(basis) AS (VALUES ('all'), ('poll'), ('own')),
seen AS (
    SELECT basis, w.*
    FROM {{window_readings}} w
    LEFT JOIN {{interruptions}} i ON i.rowkey = w.run_key
    JOIN bases ON CASE basis
        WHEN 'poll' THEN NOT is_late WHEN 'own' THEN offset_seconds < own_seconds ELSE true END
),
singles AS (
    SELECT
        basis, run_key AS rowkey,
        max(value) FILTER (sensor = 'rx000A04') AS peak,
        count(*) FILTER (sensor = 'rx000A04' AND value >= target) AS hits,
        max(offset_seconds) FILTER (sensor = 'rx000A04' AND value >= target) AS last_reach,
        count(*) FILTER (sensor = 'rx000B02' AND value = 1) AS ons
    FROM seen GROUP BY ALL
),
pairs AS (
    SELECT a.basis, a.run_key AS rowkey, count(*) AS starts, count(*) FILTER (b.value = 2) AS hot
    FROM (FROM seen WHERE sensor = 'rx000B02' AND value = 1) a
    JOIN (FROM seen WHERE sensor = 'rx000B02' AND value <> 1) b
        ON b.basis = a.basis AND b.run_key = a.run_key AND b.epoch = a.epoch - 1
    GROUP BY ALL
)
SELECT
    basis, rowkey, hub, scenario_id, poll_epoch, target, peak,
    CASE WHEN target IS NULL THEN 'no_target' WHEN peak IS NULL THEN 'no_data' ELSE 'scored' END
        AS outcome,
    coalesce(hits, 0) AS at_target,
    coalesce(last_reach, 4200) AS time_to_target,
    coalesce(ons, 0) AS on_seconds,
    coalesce(starts, 0) AS switches,
    coalesce(hot, 0) AS overflows,
    600 * switches AS switching,
    2 * on_seconds AS burning,
    150 * abs(peak - target) AS deviation,
    if(overflows > 0, 3600, 0) AS overflow,
    switching + burning + deviation + overflow + time_to_target AS score
FROM (FROM {{open_runs}}, bases)
LEFT JOIN singles USING (basis, rowkey)
LEFT JOIN pairs USING (basis, rowkey)
