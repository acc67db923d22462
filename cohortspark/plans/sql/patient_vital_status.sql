{cohort}
SELECT patient_id, gender, birth_date, death_date, death_flag FROM vital
