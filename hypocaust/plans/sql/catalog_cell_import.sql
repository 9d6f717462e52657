WITH latest AS (
    SELECT * FROM catalog_cells
    WHERE regexp_full_match(rowkey, '[0-9a-f]{8}_[0-9]{10}_[0-9]{7}') AND family = 'fd'
        AND regexp_full_match(qualifier, 'group|score|outtempdif|tempdif|iepoch|run[0-5]')
    QUALIFY row_number() OVER (PARTITION BY rowkey, qualifier ORDER BY cell_time DESC) = 1
),
gathered AS (
    SELECT rowkey, map(list(qualifier), list(cell)) AS cells, max(cell_time) AS updated_at
    FROM latest WHERE cell IS NOT NULL GROUP BY rowkey
)
SELECT
    rowkey, cells['group'] AS grp, cells['score'] AS score, cells['outtempdif'] AS outtempdif,
    cells['tempdif'] AS tempdif, cells['iepoch'] AS iepoch,
    cells['run0'] AS run0, cells['run1'] AS run1, cells['run2'] AS run2,
    cells['run3'] AS run3, cells['run4'] AS run4, cells['run5'] AS run5,
    make_timestamp(epoch_us(updated_at)) AS updated_at
FROM gathered
