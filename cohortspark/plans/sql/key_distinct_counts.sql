SELECT 'patient' AS table_name, 'patient_id' AS key_columns, CAST((SELECT count(*) FROM patient) AS BIGINT) AS rows,
    CAST((SELECT count(DISTINCT patient_id) FROM patient) AS BIGINT) AS distinct_keys,
    CAST((SELECT count(*) FROM patient WHERE patient_id IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS BIGINT) AS distinct_rows
UNION ALL
SELECT 'stay', 'stay_id', (SELECT count(*) FROM stay), (SELECT count(DISTINCT stay_id) FROM stay),
    (SELECT count(*) FROM stay WHERE stay_id IS NULL), (SELECT count(*) FROM (SELECT DISTINCT * FROM stay))
UNION ALL
SELECT 'stay', 'patient_id,hosp_id,centre', (SELECT count(*) FROM stay),
    (SELECT count(*) FROM (SELECT DISTINCT patient_id, hosp_id, centre FROM stay WHERE patient_id IS NOT NULL AND hosp_id IS NOT NULL AND centre IS NOT NULL)),
    (SELECT count(*) FROM stay WHERE patient_id IS NULL OR hosp_id IS NULL OR centre IS NULL), (SELECT count(*) FROM (SELECT DISTINCT * FROM stay))
UNION ALL
SELECT 'document_data', 'document_data_id', (SELECT count(*) FROM document_data), (SELECT count(DISTINCT document_data_id) FROM document_data),
    (SELECT count(*) FROM document_data WHERE document_data_id IS NULL), (SELECT count(*) FROM (SELECT DISTINCT * FROM document_data))
UNION ALL
SELECT 'traitement', 'ent_id', (SELECT count(*) FROM traitement), (SELECT count(DISTINCT ent_id) FROM traitement),
    (SELECT count(*) FROM traitement WHERE ent_id IS NULL), (SELECT count(*) FROM (SELECT DISTINCT * FROM traitement))
UNION ALL
SELECT 'unit_mapping', 'centre,unit_code', (SELECT count(*) FROM unit_mapping),
    (SELECT count(*) FROM (SELECT DISTINCT centre, unit_code FROM unit_mapping WHERE centre IS NOT NULL AND unit_code IS NOT NULL)),
    (SELECT count(*) FROM unit_mapping WHERE centre IS NULL OR unit_code IS NULL), (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_mapping))
