SELECT *, (sum(added) OVER (PARTITION BY reading_date ORDER BY load_date))::BIGINT AS total_after
FROM (
    SELECT
        make_timestamp(written_us)::DATE AS load_date,
        make_timestamp(epoch * 1000000)::DATE AS reading_date,
        count(*) AS added, count(DISTINCT hub) AS hubs
    FROM {{valid_readings}}
    GROUP BY ALL
)
