SELECT
    k.rowkey,
    CASE
        WHEN NOT regexp_full_match(k.rowkey, '([0-9a-f]{8}_[0-9]{10}_){2}[0-9]{7}')
            THEN 'remove_malformed'
        WHEN r.rowkey IS NULL THEN 'remove_orphan'
        WHEN r.score IS NOT NULL THEN 'remove_scored'
        WHEN q.rowkey IS NULL THEN 'add'
        ELSE 'keep'
    END AS action,
    CASE action WHEN 'keep' THEN q.cd WHEN 'add' THEN 'tbc' END AS cd,
    CASE action WHEN 'keep' THEN q.vepoch END AS vepoch
FROM (SELECT rowkey FROM run_queue UNION SELECT rowkey FROM {{open_runs}}) k
LEFT JOIN run_queue q ON q.rowkey = k.rowkey
LEFT JOIN {{valid_runs}} r ON r.rowkey = k.rowkey
