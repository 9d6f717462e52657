WITH weeks AS (
    SELECT
        hub, date_trunc('week', make_timestamp(start_epoch * 1000000))::DATE AS week_start,
        count(*) AS runs, sum(score) AS total, avg(score) AS mean_score,
        list(score ORDER BY score)[(count(*) + 1) // 2] AS median_score
    FROM {{valid_runs}} WHERE score IS NOT NULL GROUP BY hub, week_start
)
SELECT
    w.hub, w.week_start, w.runs, w.mean_score, w.median_score,
    max(w.mean_score - p.mean_score) FILTER (p.week_start = w.week_start - 7) AS mean_change,
    sum(p.total) / sum(p.runs) AS mean_4_weeks
FROM weeks w JOIN weeks p ON p.hub = w.hub AND w.week_start - p.week_start BETWEEN 0 AND 21
GROUP BY ALL
