SELECT
    rowkey,
    last(cell ORDER BY turn) FILTER (qualifier = 'cd') AS cd,
    last(cell ORDER BY turn) FILTER (qualifier = 'vepoch') AS vepoch
FROM (
    FROM {{queue_writes}}
    QUALIFY turn > max(if(op = 'delete', turn, -1)) OVER (PARTITION BY rowkey)
)
GROUP BY rowkey
