SELECT DISTINCT p.patient_id, p.centre
FROM patient p
WHERE NOT EXISTS (SELECT 1 FROM traitement t WHERE t.patient_id = p.patient_id)
