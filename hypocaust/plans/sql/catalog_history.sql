WITH contents AS (
    SELECT *, [run0, run1, run2, run3, run4, run5] AS controls FROM {{valid_catalog}}
),
periods AS (
    SELECT
        hub, scenario_id, grp, outtempdif, tempdif, controls,
        min(version_epoch) AS valid_from, count(*) AS versions, min(score) AS best_score
    FROM (
        SELECT *, row_number() OVER (PARTITION BY hub, scenario_id ORDER BY version_epoch)
            - row_number() OVER (
                PARTITION BY hub, scenario_id, grp, outtempdif, tempdif, controls
                ORDER BY version_epoch
            ) AS period
        FROM contents
    )
    GROUP BY hub, scenario_id, grp, outtempdif, tempdif, controls, period
)
SELECT
    hub, scenario_id, valid_from, lead(valid_from) OVER history AS valid_to, versions,
    grp, outtempdif, tempdif, best_score,
    controls IS DISTINCT FROM lag(controls, 1, controls) OVER history AS controls_changed
FROM periods
WINDOW history AS (PARTITION BY hub, scenario_id ORDER BY valid_from)
