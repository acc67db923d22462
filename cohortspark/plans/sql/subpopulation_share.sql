{cohort},
flags AS (
    SELECT
        ischemic_heart_disease + atrial_fibrillation + heart_failure + pacemaker + coronary_bypass + stroke_history >= 1 AS cv,
        ischemic_heart_disease + atrial_fibrillation + heart_failure + pacemaker + coronary_bypass + chronic_kidney_disease
            + stroke_history + cirrhosis + active_cancer + immunosuppression + dyslipidemia + diabetes >= 1 AS any_flag
    FROM cohort
),
counts AS (
    SELECT 'cv' AS flag_set, count(*) AS n, count(*) FILTER (WHERE cv) AS p FROM flags
    UNION ALL
    SELECT 'all', count(*), count(*) FILTER (WHERE any_flag) FROM flags
)
SELECT flag_set, CAST(n AS BIGINT) AS cohort_size, CAST(p AS BIGINT) AS patients,
    CASE WHEN n > 0 THEN round_even(100.0 * p / n, 2) ELSE 0.0 END AS pct
FROM counts
