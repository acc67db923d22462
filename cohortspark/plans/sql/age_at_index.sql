{cohort}
SELECT patient_id, age_at_admission FROM ages
