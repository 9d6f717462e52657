SELECT
    new_key AS rowkey, hub, scenario_id, 1709291100::BIGINT AS iepoch,
    cluster_id IS NOT NULL AS is_winner, source_key, coalesce(cluster_id::VARCHAR, grp) AS grp,
    n.score, n.outtempdif, n.tempdif, run0, run1, run2, run3, run4, run5
FROM {{catalog_refresh_candidates}} n JOIN {{valid_catalog}} c ON c.rowkey = n.source_key
WHERE precedence = 1
