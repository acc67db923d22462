{cohort}
SELECT
    age_at_admission,
    CAST(max(CASE WHEN age_at_admission >= 80 THEN 4 WHEN age_at_admission >= 70 THEN 3
                  WHEN age_at_admission >= 60 THEN 2 WHEN age_at_admission >= 50 THEN 1 ELSE 0 END) AS INTEGER) AS age_added,
    CAST(count(*) AS BIGINT) AS patients
FROM ages
WHERE age_at_admission IS NOT NULL
GROUP BY age_at_admission
