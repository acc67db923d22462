    SELECT 'patient' AS table_name, 'patient_id' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'patient_id') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'patient_id') AS spark_type, CAST((SELECT count(*) FROM patient WHERE patient_id IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM patient) AS BIGINT) AS rows
UNION ALL
    SELECT 'patient' AS table_name, 'gender' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'gender') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'gender') AS spark_type, CAST((SELECT count(*) FROM patient WHERE gender IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM patient) AS BIGINT) AS rows
UNION ALL
    SELECT 'patient' AS table_name, 'birth_date' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'birth_date') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'birth_date') AS spark_type, CAST((SELECT count(*) FROM patient WHERE birth_date IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM patient) AS BIGINT) AS rows
UNION ALL
    SELECT 'patient' AS table_name, 'internal_death_date' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'internal_death_date') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'internal_death_date') AS spark_type, CAST((SELECT count(*) FROM patient WHERE internal_death_date IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM patient) AS BIGINT) AS rows
UNION ALL
    SELECT 'patient' AS table_name, 'external_death_date' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'external_death_date') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'external_death_date') AS spark_type, CAST((SELECT count(*) FROM patient WHERE external_death_date IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM patient) AS BIGINT) AS rows
UNION ALL
    SELECT 'patient' AS table_name, 'last_seen_date' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'last_seen_date') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'patient' AND column_name = 'last_seen_date') AS spark_type, CAST((SELECT count(*) FROM patient WHERE last_seen_date IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM patient) AS BIGINT) AS rows
UNION ALL
    SELECT 'stay' AS table_name, 'patient_id' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'patient_id') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'patient_id') AS spark_type, CAST((SELECT count(*) FROM stay WHERE patient_id IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM stay) AS BIGINT) AS rows
UNION ALL
    SELECT 'stay' AS table_name, 'hosp_id' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'hosp_id') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'hosp_id') AS spark_type, CAST((SELECT count(*) FROM stay WHERE hosp_id IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM stay) AS BIGINT) AS rows
UNION ALL
    SELECT 'stay' AS table_name, 'centre' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'centre') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'centre') AS spark_type, CAST((SELECT count(*) FROM stay WHERE centre IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM stay) AS BIGINT) AS rows
UNION ALL
    SELECT 'stay' AS table_name, 'unit_code' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'unit_code') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'unit_code') AS spark_type, CAST((SELECT count(*) FROM stay WHERE unit_code IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM stay) AS BIGINT) AS rows
UNION ALL
    SELECT 'stay' AS table_name, 'hosp_admission_datetime' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'hosp_admission_datetime') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'hosp_admission_datetime') AS spark_type, CAST((SELECT count(*) FROM stay WHERE hosp_admission_datetime IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM stay) AS BIGINT) AS rows
UNION ALL
    SELECT 'stay' AS table_name, 'hosp_discharge_datetime' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'hosp_discharge_datetime') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'hosp_discharge_datetime') AS spark_type, CAST((SELECT count(*) FROM stay WHERE hosp_discharge_datetime IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM stay) AS BIGINT) AS rows
UNION ALL
    SELECT 'stay' AS table_name, 'inclusion_flag' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'inclusion_flag') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'stay' AND column_name = 'inclusion_flag') AS spark_type, CAST((SELECT count(*) FROM stay WHERE inclusion_flag IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM stay) AS BIGINT) AS rows
UNION ALL
    SELECT 'unit_mapping' AS table_name, 'centre' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'centre') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'centre') AS spark_type, CAST((SELECT count(*) FROM unit_mapping WHERE centre IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM unit_mapping) AS BIGINT) AS rows
UNION ALL
    SELECT 'unit_mapping' AS table_name, 'unit_code' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'unit_code') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'unit_code') AS spark_type, CAST((SELECT count(*) FROM unit_mapping WHERE unit_code IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM unit_mapping) AS BIGINT) AS rows
UNION ALL
    SELECT 'unit_mapping' AS table_name, 'unit_name' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'unit_name') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'unit_name') AS spark_type, CAST((SELECT count(*) FROM unit_mapping WHERE unit_name IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM unit_mapping) AS BIGINT) AS rows
UNION ALL
    SELECT 'unit_mapping' AS table_name, 'unit_group' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'unit_group') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'unit_mapping' AND column_name = 'unit_group') AS spark_type, CAST((SELECT count(*) FROM unit_mapping WHERE unit_group IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM unit_mapping) AS BIGINT) AS rows
UNION ALL
    SELECT 'document_data' AS table_name, 'patient_id' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'patient_id') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'patient_id') AS spark_type, CAST((SELECT count(*) FROM document_data WHERE patient_id IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM document_data) AS BIGINT) AS rows
UNION ALL
    SELECT 'document_data' AS table_name, 'hosp_id' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'hosp_id') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'hosp_id') AS spark_type, CAST((SELECT count(*) FROM document_data WHERE hosp_id IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM document_data) AS BIGINT) AS rows
UNION ALL
    SELECT 'document_data' AS table_name, 'centre' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'centre') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'centre') AS spark_type, CAST((SELECT count(*) FROM document_data WHERE centre IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM document_data) AS BIGINT) AS rows
UNION ALL
    SELECT 'document_data' AS table_name, 'terminology_code' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'terminology_code') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'terminology_code') AS spark_type, CAST((SELECT count(*) FROM document_data WHERE terminology_code IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM document_data) AS BIGINT) AS rows
UNION ALL
    SELECT 'document_data' AS table_name, 'concept_code' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'concept_code') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'document_data' AND column_name = 'concept_code') AS spark_type, CAST((SELECT count(*) FROM document_data WHERE concept_code IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM document_data) AS BIGINT) AS rows
UNION ALL
    SELECT 'traitement' AS table_name, 'patient_id' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'traitement' AND column_name = 'patient_id') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'traitement' AND column_name = 'patient_id') AS spark_type, CAST((SELECT count(*) FROM traitement WHERE patient_id IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM traitement) AS BIGINT) AS rows
UNION ALL
    SELECT 'traitement' AS table_name, 'code_atc' AS column_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'traitement' AND column_name = 'code_atc') > 0 AS present, (SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'traitement' AND column_name = 'code_atc') AS spark_type, CAST((SELECT count(*) FROM traitement WHERE code_atc IS NULL) AS BIGINT) AS null_rows, CAST((SELECT count(*) FROM traitement) AS BIGINT) AS rows
