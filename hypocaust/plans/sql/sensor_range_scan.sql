SELECT
    rowkey, hub, sensor, epoch, value,
    row_number() OVER (PARTITION BY hub, sensor ORDER BY rowkey) AS scan_position
FROM {{valid_readings}}
WHERE sensor IN ('rx000A04', 'rx000B02')
    AND rowkey >= hub || '_' || sensor || '_8290712799_9999999'
    AND rowkey < hub || '_' || sensor || '_8290799199_9999999'
