WITH writes AS (
    SELECT rowkey, op, qualifier, cell, turn FROM {{ordered_changes}} WHERE store = 'scenario_runs'
    UNION ALL
    SELECT
        rowkey, 'put',
        unnest(['scenariokey', 'settemp', 'outtempdif', 'tempdif', 'score']),
        unnest([scenariokey, settemp, outtempdif, tempdif, score]),
        0
    FROM scenario_runs
)
SELECT
    rowkey,
    last(cell ORDER BY turn) FILTER (qualifier = 'scenariokey') AS scenariokey,
    last(cell ORDER BY turn) FILTER (qualifier = 'settemp') AS settemp,
    last(cell ORDER BY turn) FILTER (qualifier = 'outtempdif') AS outtempdif,
    last(cell ORDER BY turn) FILTER (qualifier = 'tempdif') AS tempdif,
    last(cell ORDER BY turn) FILTER (qualifier = 'score') AS score,
    max(turn) > 0 AS changed
FROM (FROM writes QUALIFY turn > max(if(op = 'delete', turn, -1)) OVER (PARTITION BY rowkey))
GROUP BY rowkey
