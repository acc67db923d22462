{cohort}
SELECT DISTINCT stay_id, patient_id, centre, hosp_id, unit_code, icu_stay FROM stays
