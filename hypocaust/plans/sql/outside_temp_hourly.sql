WITH observations AS (
    SELECT location_id, epoch, curt::DOUBLE AS curt,
        lead(epoch) OVER series - epoch AS span, lead(curt) OVER series AS next_curt
    FROM {{weather_ingest}}
    WINDOW series AS (PARTITION BY location_id ORDER BY epoch)
)
SELECT location_id, epoch AS hour_epoch, curt, 0::BIGINT AS span_seconds
FROM observations WHERE epoch % 3600 = 0
UNION ALL
SELECT location_id, hour_epoch, curt + (next_curt - curt) * (hour_epoch - epoch) / span, span
FROM (
    SELECT *, unnest(range(epoch // 3600 * 3600 + 3600, epoch + span, 3600)) AS hour_epoch
    FROM observations WHERE span <= 21600
)
