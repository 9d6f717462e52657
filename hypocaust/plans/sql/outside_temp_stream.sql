WITH stored AS (
    SELECT location_id, rowkey, TRY_CAST(regexp_extract(curt, '^[+-]?[0-9]+$') AS INTEGER) AS was
    FROM outside_temp
)
SELECT location_id, rowkey, epoch, merged.curt, fetch_id, was AS stored_curt
FROM {{weather_ingest}} merged
LEFT JOIN {{weather_stream}} USING (location_id, rowkey)
LEFT JOIN stored USING (location_id, rowkey)
