-- Each distinct weather document, with its time and temperature and whether both are usable.
SELECT
    *,
    TRY_CAST(document ->> '$.dt' AS BIGINT) AS epoch,
    TRY_CAST(round((TRY_CAST(document ->> '$.main.temp' AS DOUBLE) - 273.15) * 100) AS INTEGER)
        AS curt,
    coalesce(
        json_type(document, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(document, '$.dt') IN ('BIGINT', 'UBIGINT')
            AND epoch BETWEEN 0 AND 9999999999
            AND curt IS NOT NULL,
        false
    ) AS usable
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM weather_docs)
