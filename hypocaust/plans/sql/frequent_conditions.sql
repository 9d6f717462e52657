SELECT
    floor(outtempdif / 50)::BIGINT * 50 AS out_band, floor(tempdif / 25)::BIGINT * 25 AS in_band,
    count(*) AS runs
FROM {{valid_runs}}
WHERE outtempdif IS NOT NULL AND tempdif IS NOT NULL
GROUP BY out_band, in_band
QUALIFY 200 * runs >= sum(runs) OVER ()
