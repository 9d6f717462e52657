SELECT
    c.rowkey, count(r.rowkey) AS runs,
    CASE
        WHEN c.rowkey IN (SELECT rowkey FROM {{current_catalog}}) THEN 'keep_newest'
        WHEN runs > 0 THEN 'keep_used'
        ELSE 'archive'
    END AS action
FROM {{valid_catalog}} c LEFT JOIN {{valid_runs}} r ON r.scenariokey = c.rowkey
GROUP BY c.rowkey
