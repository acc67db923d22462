{cohort}
SELECT patient_id, time, event, icu_stay_flag, cv_history, omt_score FROM calendar
