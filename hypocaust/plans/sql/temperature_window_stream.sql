SELECT
    hub, epoch // 900 * 900 - back AS span_start, count(*) AS readings,
    min(value) AS low, max(value) AS peak, avg(value) AS mean_temp
FROM {{valid_readings}}, range(0, 3600, 900) quarters(back)
WHERE sensor = 'rx000A04' AND written_us <= (epoch + 7200) * 1000000
GROUP BY ALL
