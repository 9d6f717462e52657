-- The queue's snapshot as puts before all others, followed by its changes.
SELECT rowkey, op, qualifier, cell, turn, change_id, epoch_us(changed_at) AS changed_us
FROM {{ordered_changes}} WHERE store = 'run_queue'
UNION ALL
SELECT rowkey, 'put', unnest(['cd', 'vepoch']), unnest([cd, vepoch]), 0, NULL, NULL FROM run_queue
