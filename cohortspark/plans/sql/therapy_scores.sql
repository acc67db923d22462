{cohort}
SELECT patient_id, omt_score, cv_history,
    CAST(CASE WHEN ischemic_heart_disease + atrial_fibrillation + heart_failure + pacemaker + coronary_bypass + chronic_kidney_disease
                 + stroke_history + cirrhosis + active_cancer + immunosuppression + dyslipidemia + diabetes >= 1 THEN 1 ELSE 0 END AS TINYINT) AS any_comorbidity
FROM groups
