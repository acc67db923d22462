SELECT DISTINCT patient_id
FROM (SELECT patient_id, hosp_id, centre, max(inclusion_flag) AS flag FROM stay GROUP BY patient_id, hosp_id, centre)
WHERE flag = 1
