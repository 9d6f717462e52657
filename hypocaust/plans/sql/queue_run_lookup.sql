SELECT
    q.rowkey, q.start_epoch, r.rowkey IS NOT NULL AS run_found, r.settemp, r.scenariokey,
    c.rowkey IS NOT NULL AS scenario_found, run0, run1, run2, run3, run4, run5
FROM {{valid_entries}} q
LEFT JOIN {{valid_runs}} r ON r.rowkey = q.rowkey
LEFT JOIN scenario_catalog c ON c.rowkey = r.scenariokey
WHERE is_due
