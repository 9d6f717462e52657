WITH waits AS (SELECT unnest([0, 1, 2, 4, 8, 24, 48]) AS extra_hours),
misses AS (
    SELECT
        extra_hours, run_key,
        count(*) FILTER (written_us > (r.poll_epoch + 3600 * extra_hours) * 1000000) AS missed
    FROM {{window_readings}} w JOIN {{open_runs}} r ON r.rowkey = w.run_key, waits
    GROUP BY ALL
)
SELECT
    extra_hours, count(*) AS runs, count(*) FILTER (missed = 0) AS complete_runs,
    sum(missed)::BIGINT AS missed_readings
FROM misses GROUP BY ALL
