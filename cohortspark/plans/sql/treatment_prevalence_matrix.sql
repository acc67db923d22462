{cohort},
diseases AS (
    SELECT * FROM (VALUES ('ischemic_heart_disease'), ('atrial_fibrillation'), ('heart_failure'), ('pacemaker'), ('coronary_bypass'),
        ('chronic_kidney_disease'), ('stroke_history'), ('cirrhosis'), ('active_cancer'), ('immunosuppression'), ('dyslipidemia'), ('diabetes')) v(disease)
),
drug_names AS (SELECT * FROM (VALUES ('beta_blocker'), ('acei'), ('arb'), ('anti_aldosterone'), ('furosemide')) v(drug)),
long AS (
    SELECT c.patient_id, u.disease, u.has, m.drug, m.takes
    FROM cohort c,
    LATERAL (SELECT * FROM (VALUES
        ('ischemic_heart_disease', c.ischemic_heart_disease), ('atrial_fibrillation', c.atrial_fibrillation), ('heart_failure', c.heart_failure),
        ('pacemaker', c.pacemaker), ('coronary_bypass', c.coronary_bypass), ('chronic_kidney_disease', c.chronic_kidney_disease),
        ('stroke_history', c.stroke_history), ('cirrhosis', c.cirrhosis), ('active_cancer', c.active_cancer),
        ('immunosuppression', c.immunosuppression), ('dyslipidemia', c.dyslipidemia), ('diabetes', c.diabetes)) v(disease, has)) u,
    LATERAL (SELECT * FROM (VALUES ('beta_blocker', c.beta_blocker), ('acei', c.acei), ('arb', c.arb),
        ('anti_aldosterone', c.anti_aldosterone), ('furosemide', c.furosemide)) v(drug, takes)) m
)
SELECT d.disease, r.drug,
    CAST(count(l.patient_id) FILTER (WHERE l.has = 1) AS BIGINT) AS patients,
    coalesce(100.0 * count(l.patient_id) FILTER (WHERE l.has = 1 AND l.takes = 1) / nullif(count(l.patient_id) FILTER (WHERE l.has = 1), 0), 0.0) AS pct
FROM diseases d CROSS JOIN drug_names r
LEFT JOIN long l ON l.disease = d.disease AND l.drug = r.drug
GROUP BY d.disease, r.drug
