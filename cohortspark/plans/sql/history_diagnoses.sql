{cohort}
SELECT * FROM history_dx
