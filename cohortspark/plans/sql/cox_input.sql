{cohort}
SELECT c.patient_id, c.time, c.event, g.omt_score, g.furosemide, CAST(g.omt_score * g.furosemide AS INTEGER) AS omt_furosemide,
    CAST(CASE WHEN g.gender = 'M' THEN 1 WHEN g.gender = 'F' THEN 0 END AS INTEGER) AS gender_code,
    g.age_at_admission, g.charlson_score, g.hfrs_score
FROM calendar c
JOIN groups g ON g.patient_id = c.patient_id
WHERE c.cv_history = 1 AND c.time IS NOT NULL AND c.event IS NOT NULL AND g.omt_score IS NOT NULL AND g.furosemide IS NOT NULL
