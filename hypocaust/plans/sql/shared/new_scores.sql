-- The open runs that get a score.
SELECT * FROM {{scores_by_basis}} WHERE basis = 'all' AND outcome = 'scored'
