{cohort}
SELECT * FROM history
