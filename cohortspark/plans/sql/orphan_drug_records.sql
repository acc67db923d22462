SELECT t.ent_id, t.patient_id, t.code_atc, t.context_id
FROM traitement t
WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = t.patient_id)
