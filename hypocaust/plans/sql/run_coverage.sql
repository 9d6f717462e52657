WITH seen AS (FROM {{window_readings}}),
marks AS (
    SELECT run_key AS rowkey, sensor, offset_seconds FROM seen
    UNION
    SELECT rowkey, sensor, border
    FROM {{open_runs}},
        (VALUES ('rx000A04'), ('rx000B02')) s(sensor), (VALUES (0), (3600)) b(border)
),
gaps AS (
    SELECT
        rowkey,
        max(gap) FILTER (sensor = 'rx000A04') AS longest_temp_gap,
        max(gap) FILTER (sensor = 'rx000B02') AS longest_boiler_gap
    FROM (
        SELECT *, offset_seconds - lag(offset_seconds) OVER series AS gap
        FROM marks WINDOW series AS (PARTITION BY rowkey, sensor ORDER BY offset_seconds)
    )
    GROUP BY ALL
)
SELECT
    g.rowkey,
    count(DISTINCT epoch) FILTER (sensor = 'rx000A04') AS temp_seconds,
    count(DISTINCT epoch) FILTER (sensor = 'rx000B02') AS boiler_seconds,
    count(*) FILTER (sensor = 'rx000B02' AND value = 1)
        - count(DISTINCT epoch) FILTER (sensor = 'rx000B02' AND value = 1) AS extra_on_readings,
    longest_temp_gap, longest_boiler_gap
FROM gaps g LEFT JOIN seen ON run_key = g.rowkey
GROUP BY ALL
