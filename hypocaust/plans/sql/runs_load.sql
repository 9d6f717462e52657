SELECT
    * EXCLUDE (poll_epoch),
    CASE
        WHEN score IS NULL THEN 'open'
        WHEN scenariokey IS NULL OR outtempdif IS NULL OR tempdif IS NULL THEN 'unusable'
        ELSE 'scored'
    END AS stage
FROM {{valid_runs}}
