SELECT * FROM {{valid_runs}}
WHERE COLUMNS(['scenariokey', 'outtempdif', 'tempdif', 'score']) IS NOT NULL
