WITH stays AS (SELECT DISTINCT stay_id, patient_id, centre, unit_code FROM stay)
SELECT s.centre, s.unit_code, CAST(count(*) AS BIGINT) AS stays, CAST(count(DISTINCT s.patient_id) AS BIGINT) AS patients
FROM stays s
WHERE NOT EXISTS (SELECT 1 FROM unit_mapping u WHERE u.centre = s.centre AND u.unit_code = s.unit_code)
GROUP BY s.centre, s.unit_code
