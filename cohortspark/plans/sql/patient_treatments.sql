{cohort}
SELECT
    i.patient_id,
    CAST(coalesce(d.beta_blocker, 0) AS TINYINT) AS beta_blocker,
    CAST(coalesce(d.acei, 0) AS TINYINT) AS acei,
    CAST(coalesce(d.arb, 0) AS TINYINT) AS arb,
    CAST(coalesce(d.anti_aldosterone, 0) AS TINYINT) AS anti_aldosterone,
    CAST(coalesce(d.furosemide, 0) AS TINYINT) AS furosemide
FROM idx i
LEFT JOIN drugs d ON d.patient_id = i.patient_id
