{cohort}
SELECT c.patient_id, c.concept_code, a.age_at_admission
FROM hcodes c
LEFT JOIN ages a ON a.patient_id = c.patient_id
