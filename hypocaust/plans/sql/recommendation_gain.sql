SELECT
    hub,
    count(*) FILTER (followed) AS followed_runs, count(*) FILTER (NOT followed) AS other_runs,
    avg(score) FILTER (followed) AS followed_mean, avg(score) FILTER (NOT followed) AS other_mean,
    other_mean - followed_mean AS gain
FROM {{scored_runs}} JOIN {{scenario_choice}} USING (rowkey)
WHERE followed IS NOT NULL
GROUP BY hub
