WITH hours AS (
    SELECT
        location_id, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour,
        count(*) AS tried, count(*) FILTER (NOT usable) AS failed
    FROM {{parsed_documents}} GROUP BY ALL
)
SELECT
    location_id, hour::DATE AS fetch_date,
    sum(tried)::BIGINT AS attempts, sum(failed)::BIGINT AS failures, count(*) AS hours_tried,
    count(*) FILTER (failed > 0 AND failed < tried) AS hours_saved,
    count(*) FILTER (failed = tried) AS hours_lost
FROM hours GROUP BY ALL
