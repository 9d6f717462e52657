WITH usage AS (
    SELECT hub, reading_date, count(*) FILTER (value = 1) AS on_seconds
    FROM {{readings_load}} WHERE sensor = 'rx000B02' GROUP BY ALL
),
observed AS (
    SELECT location_id, make_timestamp(epoch * 1000000)::DATE AS reading_date, curt
    FROM {{weather_ingest}}
)
SELECT
    hub, reading_date, on_seconds, count(curt) AS observations, avg(curt) / 100 AS mean_outside,
    CASE WHEN mean_outside > 18 THEN 0 ELSE 18 - mean_outside END AS degree_days,
    on_seconds / nullif(degree_days, 0) AS seconds_per_degree_day
FROM usage LEFT JOIN hubs USING (hub) LEFT JOIN observed USING (location_id, reading_date)
GROUP BY hub, reading_date, on_seconds
