SELECT
    q.rowkey,
    if(is_due, 'running', q.cd) AS cd,
    if(is_due, '1709291100', q.vepoch) AS vepoch,
    coalesce(is_due, false) AS claimed
FROM run_queue q LEFT JOIN {{valid_entries}} e ON e.rowkey = q.rowkey
