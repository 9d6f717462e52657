SELECT
    rowkey, r.version_epoch AS used_epoch, max(v.version_epoch) AS current_epoch,
    count(*) AS versions_behind, start_epoch - min(v.version_epoch) AS stale_seconds
FROM {{valid_runs}} r
JOIN (SELECT DISTINCT hub, version_epoch FROM {{valid_catalog}}) v
    ON v.hub = r.hub AND v.version_epoch > r.version_epoch AND v.version_epoch <= start_epoch
GROUP BY rowkey, r.version_epoch, start_epoch
