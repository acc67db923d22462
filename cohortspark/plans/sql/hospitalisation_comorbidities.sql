{cohort},
hd AS (
    SELECT
        h.patient_id, h.hosp_id, h.centre, r.disease,
        starts_with(h.concept_code, 'C')
            AND regexp_matches(substr(h.concept_code, 2, 2), '^[0-9]+$')
            AND TRY_CAST(substr(h.concept_code, 2, 2) AS INTEGER) BETWEEN 0 AND 97 AS cancer_range
    FROM history_dx h
    LEFT JOIN code_rules r ON r.code = h.concept_code
)
SELECT
    patient_id, hosp_id, centre,
    CAST(max(CASE WHEN disease = 'ischemic_heart_disease' THEN 1 ELSE 0 END) AS TINYINT) AS ischemic_heart_disease,
    CAST(max(CASE WHEN disease = 'atrial_fibrillation' THEN 1 ELSE 0 END) AS TINYINT) AS atrial_fibrillation,
    CAST(max(CASE WHEN disease = 'heart_failure' THEN 1 ELSE 0 END) AS TINYINT) AS heart_failure,
    CAST(max(CASE WHEN disease = 'pacemaker' THEN 1 ELSE 0 END) AS TINYINT) AS pacemaker,
    CAST(max(CASE WHEN disease = 'coronary_bypass' THEN 1 ELSE 0 END) AS TINYINT) AS coronary_bypass,
    CAST(max(CASE WHEN disease = 'chronic_kidney_disease' THEN 1 ELSE 0 END) AS TINYINT) AS chronic_kidney_disease,
    CAST(max(CASE WHEN disease = 'stroke_history' THEN 1 ELSE 0 END) AS TINYINT) AS stroke_history,
    CAST(max(CASE WHEN disease = 'cirrhosis' THEN 1 ELSE 0 END) AS TINYINT) AS cirrhosis,
    CAST(max(CASE WHEN disease = 'active_cancer' OR coalesce(cancer_range, false) THEN 1 ELSE 0 END) AS TINYINT) AS active_cancer,
    CAST(max(CASE WHEN disease = 'immunosuppression' THEN 1 ELSE 0 END) AS TINYINT) AS immunosuppression,
    CAST(max(CASE WHEN disease = 'dyslipidemia' THEN 1 ELSE 0 END) AS TINYINT) AS dyslipidemia,
    CAST(max(CASE WHEN disease = 'diabetes' THEN 1 ELSE 0 END) AS TINYINT) AS diabetes
FROM hd
GROUP BY patient_id, hosp_id, centre
