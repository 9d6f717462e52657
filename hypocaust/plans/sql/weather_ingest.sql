WITH stored AS (
    SELECT location_id, rowkey, TRY_CAST(regexp_extract(curt, '^[+-]?[0-9]+$') AS INTEGER) AS was
    FROM outside_temp
    WHERE regexp_full_match(rowkey, '[0-9]{10}') AND was IS NOT NULL
)
SELECT
    location_id, rowkey, 9999999999 - rowkey::BIGINT AS epoch, coalesce(d.curt, was) AS curt,
    CASE WHEN d.curt IS NULL THEN 'kept' WHEN was IS NULL THEN 'inserted' ELSE 'replaced' END
        AS origin
FROM stored FULL JOIN {{weather_stream}} d USING (location_id, rowkey)
