{cohort},
flags AS (
    SELECT omt_score,
        ischemic_heart_disease + atrial_fibrillation + heart_failure + pacemaker + coronary_bypass + stroke_history >= 1 AS cv,
        ischemic_heart_disease + atrial_fibrillation + heart_failure + pacemaker + coronary_bypass + chronic_kidney_disease
            + stroke_history + cirrhosis + active_cancer + immunosuppression + dyslipidemia + diabetes >= 1 AS any_flag
    FROM cohort
),
members AS (
    SELECT 'cv' AS flag_set, omt_score FROM flags WHERE cv
    UNION ALL
    SELECT 'all', omt_score FROM flags WHERE any_flag
),
grid AS (
    SELECT f.flag_set, CAST(s.s AS INTEGER) AS omt_score FROM (VALUES ('cv'), ('all')) f(flag_set), range(0, 5) s(s)
)
SELECT g.flag_set, g.omt_score,
    CAST((SELECT count(*) FROM members m WHERE m.flag_set = g.flag_set AND m.omt_score = g.omt_score) AS BIGINT) AS patients,
    coalesce(100.0 * (SELECT count(*) FROM members m WHERE m.flag_set = g.flag_set AND m.omt_score = g.omt_score)
        / nullif((SELECT count(*) FROM members m WHERE m.flag_set = g.flag_set), 0), 0.0) AS pct
FROM grid g
