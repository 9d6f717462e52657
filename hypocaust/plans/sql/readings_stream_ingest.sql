WITH received AS (
    SELECT sender, make_timestamp(epoch_us(written_at))::DATE AS arrival_date, count(*) AS received
    FROM sensor_values GROUP BY ALL
)
SELECT
    r.*, received - count(*) AS copies,
    count(*) FILTER (NOT well_formed) AS bad_keys,
    count(*) FILTER (well_formed AND value IS NULL) AS bad_values,
    count(value) FILTER (well_formed) AS accepted
FROM received r
JOIN {{checked_uploads}} u
    ON u.sender = r.sender AND make_timestamp(epoch_us(written_at))::DATE = arrival_date
GROUP BY r.sender, arrival_date, received
