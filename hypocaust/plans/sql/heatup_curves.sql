WITH rises AS (
    SELECT
        run_key, run_minute::INTEGER AS run_minute,
        arg_max(value, (epoch, seq))::BIGINT - arg_min(value, (epoch, seq)) AS rise
    FROM {{window_readings}} JOIN range(1, 61) m(run_minute) ON offset_seconds < 60 * run_minute
    WHERE sensor = 'rx000A04'
    GROUP BY ALL
)
SELECT
    scenario_id, run_minute, count(*) AS runs, avg(rise) AS mean_rise,
    list(rise ORDER BY rise)[(count(*) + 1) // 2] AS median_rise
FROM rises JOIN {{open_runs}} ON rowkey = run_key
WHERE scenario_id IS NOT NULL
GROUP BY scenario_id, run_minute
