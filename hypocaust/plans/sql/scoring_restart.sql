SELECT
    q.rowkey,
    TRY_CAST(1709291100 - claim_epoch::HUGEINT AS BIGINT) AS claim_age,
    CASE
        WHEN r.score IS NOT NULL THEN 'already_scored'
        WHEN claim_age <= 3600 THEN 'wait'
        WHEN r.rowkey IS NULL THEN 'no_run'
        WHEN s.score IS NOT NULL THEN 'scored'
        ELSE 'released'
    END AS action,
    CASE action WHEN 'already_scored' THEN r.score WHEN 'scored' THEN s.score END AS score,
    CASE action WHEN 'wait' THEN cd WHEN 'released' THEN 'tbc' END AS cd_after
FROM {{valid_entries}} q
LEFT JOIN {{valid_runs}} r ON r.rowkey = q.rowkey
LEFT JOIN {{run_score}} s ON s.rowkey = q.rowkey
WHERE is_running
