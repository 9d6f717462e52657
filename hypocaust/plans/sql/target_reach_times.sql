WITH reaches AS (
    SELECT
        run_key AS rowkey,
        min(offset_seconds) FILTER (value >= target) AS first_reach,
        max(offset_seconds) FILTER (value >= target) AS last_reach,
        max(offset_seconds) FILTER (value < target) AS last_below
    FROM {{window_readings}} WHERE sensor = 'rx000A04' GROUP BY ALL
)
SELECT
    rowkey, first_reach, last_reach,
    score - time_to_target + coalesce(first_reach, 4200) AS score_first,
    score AS score_last,
    coalesce(last_below > first_reach, false) AS fell_back
FROM {{new_scores}} JOIN reaches USING (rowkey)
