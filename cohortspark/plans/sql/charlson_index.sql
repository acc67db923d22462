{cohort}
SELECT
    i.patient_id,
    CAST(coalesce(c.charlson_1987, 0) AS INTEGER) AS charlson_1987,
    CAST(coalesce(c.charlson_2011, 0) AS INTEGER) AS charlson_2011,
    CAST(coalesce(c.charlson_1987, 0)
        + CASE WHEN a.age_at_admission >= 80 THEN 4 WHEN a.age_at_admission >= 70 THEN 3
               WHEN a.age_at_admission >= 60 THEN 2 WHEN a.age_at_admission >= 50 THEN 1 ELSE 0 END AS INTEGER) AS charlson_age_adjusted
FROM idx i
LEFT JOIN charlson c ON c.patient_id = i.patient_id
LEFT JOIN ages a ON a.patient_id = i.patient_id
