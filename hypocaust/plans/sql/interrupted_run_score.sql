SELECT
    rowkey, next_key, own_seconds,
    max(score) FILTER (basis = 'all') AS full_score,
    max(score) FILTER (basis = 'own') AS own_score
FROM {{scores_by_basis}} JOIN {{interruptions}} USING (rowkey)
GROUP BY ALL
