{cohort}
SELECT * FROM cohort
