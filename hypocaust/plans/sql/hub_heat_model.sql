WITH samples AS (
    SELECT
        r.hub, r.outtempdif::HUGEINT AS z,
        (count(*) FILTER (sensor = 'rx000B02' AND value = 1))::HUGEINT AS x,
        (arg_max(value, (epoch, seq)) FILTER (sensor = 'rx000A04'))::HUGEINT
            - arg_min(value, (epoch, seq)) FILTER (sensor = 'rx000A04') AS y
    FROM {{window_readings}} w JOIN {{open_runs}} r ON r.rowkey = w.run_key
    WHERE r.outtempdif IS NOT NULL
    GROUP BY run_key, r.hub, r.outtempdif
    HAVING count(DISTINCT epoch) FILTER (sensor = 'rx000A04') >= 2
),
fits AS (
    SELECT
        hub, count(*) AS runs,
        if(runs >= 3, nullif(sum(x * x) * sum(z * z) - sum(x * z) * sum(x * z), 0), NULL) AS det,
        (sum(x * y) * sum(z * z) - sum(z * y) * sum(x * z)) / det AS gain,
        (sum(x * y) * sum(x * z) - sum(z * y) * sum(x * x)) / det AS loss
    FROM samples GROUP BY hub
)
SELECT hub, runs, gain, loss, sqrt(avg((y - gain * x + loss * z) ** 2)) AS rmse
FROM samples JOIN fits USING (hub)
GROUP BY ALL
