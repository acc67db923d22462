{cohort}
SELECT i.patient_id, CAST(coalesce(h.hfrs_score, 0.0) AS DOUBLE) AS hfrs_score
FROM idx i
LEFT JOIN hfrs h ON h.patient_id = i.patient_id
