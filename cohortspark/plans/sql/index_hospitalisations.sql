{cohort}
SELECT * FROM idx
