{cohort},
lab AS (
    SELECT DISTINCT patient_id, concept_code, datetime, document_data_id, numeric_value, unit
    FROM document_data
    WHERE lower(terminology_code) = 'loinc' AND concept_code IS NOT NULL AND datetime IS NOT NULL
        AND numeric_value IS NOT NULL AND NOT isnan(numeric_value)
)
SELECT h.patient_id, h.hosp_id, h.centre, l.concept_code, l.numeric_value, l.unit, l.datetime AS measured_at,
    date_diff('day', CAST(l.datetime AS DATE), CAST(h.hosp_admission_datetime AS DATE)) AS days_before
FROM hosps h
JOIN lab l ON l.patient_id = h.patient_id AND l.datetime < h.hosp_admission_datetime
QUALIFY row_number() OVER (
    PARTITION BY h.patient_id, h.hosp_id, h.centre, l.concept_code ORDER BY l.datetime DESC, l.document_data_id DESC
) = 1
