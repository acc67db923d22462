{cohort}
SELECT
    i.patient_id,
    CAST(coalesce(c.ischemic_heart_disease, 0) AS TINYINT) AS ischemic_heart_disease,
    CAST(coalesce(c.atrial_fibrillation, 0) AS TINYINT) AS atrial_fibrillation,
    CAST(coalesce(c.heart_failure, 0) AS TINYINT) AS heart_failure,
    CAST(coalesce(c.pacemaker, 0) AS TINYINT) AS pacemaker,
    CAST(coalesce(c.coronary_bypass, 0) AS TINYINT) AS coronary_bypass,
    CAST(coalesce(c.chronic_kidney_disease, 0) AS TINYINT) AS chronic_kidney_disease,
    CAST(coalesce(c.stroke_history, 0) AS TINYINT) AS stroke_history,
    CAST(coalesce(c.cirrhosis, 0) AS TINYINT) AS cirrhosis,
    CAST(coalesce(c.active_cancer, 0) AS TINYINT) AS active_cancer,
    CAST(coalesce(c.immunosuppression, 0) AS TINYINT) AS immunosuppression,
    CAST(coalesce(c.dyslipidemia, 0) AS TINYINT) AS dyslipidemia,
    CAST(coalesce(c.diabetes, 0) AS TINYINT) AS diabetes
FROM idx i
LEFT JOIN comorb c ON c.patient_id = i.patient_id
