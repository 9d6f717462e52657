SELECT * FROM (
    SELECT
        rowkey, 'fd' AS family,
        unnest([
            'group', 'score', 'outtempdif', 'tempdif', 'iepoch',
            'run0', 'run1', 'run2', 'run3', 'run4', 'run5'
        ]) AS qualifier,
        unnest([
            grp, score::VARCHAR, outtempdif::VARCHAR, tempdif::VARCHAR, iepoch::VARCHAR,
            run0, run1, run2, run3, run4, run5
        ]) AS cell
    FROM {{current_catalog}} WHERE in_newest
)
WHERE cell IS NOT NULL
