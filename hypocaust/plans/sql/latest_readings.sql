SELECT
    hub, sensor, rowkey, epoch, value, 1709291100 - epoch AS age_seconds,
    count(*) OVER (PARTITION BY hub, sensor) AS readings
FROM {{valid_readings}}
QUALIFY row_number() OVER (PARTITION BY hub, sensor ORDER BY rowkey) = 1
