SELECT
    rowkey, cluster_id,
    (r.outtempdif - c.outtempdif) * (r.outtempdif - c.outtempdif)
        + (r.tempdif - c.tempdif) * (r.tempdif - c.tempdif) AS squared_distance,
    score IS NULL AS is_open
FROM {{valid_runs}} r, preset_centres c
WHERE squared_distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY squared_distance, cluster_id) = 1
