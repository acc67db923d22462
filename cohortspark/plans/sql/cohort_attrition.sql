{cohort},
steps AS (
    SELECT 1 AS ordinal, 'unit_stays' AS step, (SELECT count(DISTINCT stay_id) FROM stay) AS rows
    UNION ALL SELECT 2, 'hospitalisations', (SELECT count(*) FROM hosps)
    UNION ALL SELECT 3, 'inclusion_hospitalisations', (SELECT count(*) FROM hosps WHERE inclusion_flag = 1)
    UNION ALL SELECT 4, 'included_patients', (SELECT count(*) FROM idx)
    UNION ALL SELECT 5, 'history_hospitalisations', (SELECT count(*) FROM history)
    UNION ALL SELECT 6, 'cohort_patients', (SELECT count(*) FROM cohort)
    UNION ALL SELECT 7, 'calendar_followup_kept', (SELECT count(*) FROM calendar)
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, step, CAST(rows AS BIGINT) AS rows FROM steps
