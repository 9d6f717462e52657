SELECT location_id, lpad((9999999999 - epoch)::VARCHAR, 10, '0') AS rowkey, curt, fetch_id
FROM {{parsed_documents}}
WHERE usable
WINDOW latest_first AS (PARTITION BY location_id, epoch ORDER BY fetched_at DESC, fetch_id DESC)
QUALIFY row_number() OVER latest_first = 1
