{cohort}
SELECT * FROM hosps
