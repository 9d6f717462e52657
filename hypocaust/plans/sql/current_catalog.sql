SELECT
    *,
    count(*) OVER (PARTITION BY hub, scenario_id) AS versions,
    version_epoch = max(version_epoch) OVER (PARTITION BY hub) AS in_newest
FROM {{valid_catalog}}
QUALIFY row_number() OVER (PARTITION BY hub, scenario_id ORDER BY version_epoch DESC) = 1
