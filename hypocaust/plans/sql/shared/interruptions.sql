-- Open runs whose successor starts within their hour.
SELECT r.rowkey, n.rowkey AS next_key, n.start_epoch - r.start_epoch AS own_seconds
FROM {{open_runs}} r
JOIN {{valid_runs}} n
    ON n.hub = r.hub AND n.start_epoch > r.start_epoch AND n.start_epoch < r.start_epoch + 3600
QUALIFY row_number() OVER (PARTITION BY r.rowkey ORDER BY n.start_epoch, n.rowkey) = 1
