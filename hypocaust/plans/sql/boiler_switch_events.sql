WITH boiler AS (FROM {{valid_readings}} WHERE sensor = 'rx000B02')
SELECT a.hub, a.epoch, count(*) AS switches, count(*) FILTER (b.value = 2) AS overflows
FROM boiler a JOIN boiler b ON b.hub = a.hub AND b.epoch = a.epoch - 1
WHERE a.value = 1 AND b.value <> 1
GROUP BY ALL
