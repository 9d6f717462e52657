SELECT
    rowkey,
    last(cell ORDER BY turn) FILTER (qualifier = 'cd') AS cd,
    last(cell ORDER BY turn) FILTER (qualifier = 'vepoch') AS vepoch,
    last(change_id ORDER BY turn) AS last_change_id
FROM (
    FROM {{queue_writes}}
    WHERE turn = 0 OR changed_us <= epoch_us(TIMESTAMP '2024-03-02 11:06:00')
    QUALIFY turn > max(if(op = 'delete', turn, -1)) OVER (PARTITION BY rowkey)
)
GROUP BY rowkey
