WITH
unit_norm AS (
    SELECT
        centre,
        unit_code,
        trim(regexp_replace(translate(lower(coalesce(unit_name, '')), 'éèêëàâçïîôùû', 'eeeeaaciiouu'), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS unit_name_norm,
        trim(regexp_replace(translate(lower(coalesce(unit_group, '')), 'éèêëàâçïîôùû', 'eeeeaaciiouu'), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS unit_group_norm
    FROM unit_mapping
),
unit_terms AS (
    SELECT
        *,
        regexp_matches(unit_name_norm, 'reanimation|soins intensifs|soin intensif|surveillance continue|soins critiques|soin critique')
            OR regexp_matches(unit_name_norm, '(^|[^\p{L}\p{N}])(rea|usi|usc|usic|usinv)([^\p{L}\p{N}]|$)') AS name_icu,
        regexp_matches(unit_group_norm, 'reanimation|soins intensifs|soin intensif|surveillance continue|soins critiques|soin critique')
            OR regexp_matches(unit_group_norm, '(^|[^\p{L}\p{N}])(rea|usi|usc|usic|usinv)([^\p{L}\p{N}]|$)') AS group_icu,
        regexp_matches(unit_name_norm, 'pediatr|neonat|enfant|nourrisson')
            OR regexp_matches(unit_name_norm, '(^|[^\p{L}\p{N}])(ped|neona)([^\p{L}\p{N}]|$)') AS name_paed,
        regexp_matches(unit_group_norm, 'pediatr|neonat|enfant|nourrisson')
            OR regexp_matches(unit_group_norm, '(^|[^\p{L}\p{N}])(ped|neona)([^\p{L}\p{N}]|$)') AS group_paed
    FROM unit_norm
),
units AS (
    SELECT
        centre,
        unit_code,
        min(unit_name_norm) AS unit_name_norm,
        min(unit_group_norm) AS unit_group_norm,
        CAST(max(CASE WHEN (name_icu OR group_icu) AND NOT (name_paed OR group_paed) THEN 1 ELSE 0 END) AS TINYINT) AS icu_unit
    FROM unit_terms
    GROUP BY centre, unit_code
),
stays AS (
    SELECT s.*, CAST(coalesce(u.icu_unit, 0) AS TINYINT) AS icu_stay
    FROM stay s
    LEFT JOIN units u ON s.centre = u.centre AND s.unit_code = u.unit_code
),
hosps AS (
    SELECT
        patient_id,
        hosp_id,
        centre,
        min(hosp_admission_datetime) AS hosp_admission_datetime,
        max(hosp_discharge_datetime) AS hosp_discharge_datetime,
        max(inclusion_flag) AS inclusion_flag,
        CAST(max(icu_stay) AS TINYINT) AS icu_stay_flag
    FROM stays
    GROUP BY patient_id, hosp_id, centre
),
idx AS (
    SELECT patient_id, hosp_id, centre, hosp_admission_datetime, hosp_discharge_datetime, inclusion_flag, icu_stay_flag
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY patient_id
                ORDER BY hosp_admission_datetime ASC NULLS FIRST, hosp_id ASC NULLS FIRST, centre ASC NULLS FIRST
            ) AS rn
        FROM hosps
        WHERE inclusion_flag = 1
    )
    WHERE rn = 1
),
history AS (
    SELECT * FROM hosps
    WHERE inclusion_flag = 0 AND patient_id IN (SELECT patient_id FROM idx)
),
dx AS (
    SELECT DISTINCT patient_id, hosp_id, centre, concept_code
    FROM document_data
    WHERE terminology_code = 'CIM-10' OR lower(terminology_code) = 'cim10'
),
history_dx AS (
    SELECT h.patient_id, h.hosp_id, h.centre, d.concept_code
    FROM history h
    LEFT JOIN dx d ON h.patient_id = d.patient_id AND h.hosp_id = d.hosp_id AND h.centre = d.centre
),
code_rules AS (
    SELECT DISTINCT disease, code FROM disease_codes WHERE code <> ''
),
hcodes AS (
    SELECT DISTINCT patient_id, concept_code FROM history_dx WHERE concept_code IS NOT NULL
),
code_disease AS (
    SELECT
        c.patient_id,
        c.concept_code,
        r.disease,
        starts_with(c.concept_code, 'C')
            AND regexp_matches(substr(c.concept_code, 2, 2), '^[0-9]+$')
            AND TRY_CAST(substr(c.concept_code, 2, 2) AS INTEGER) BETWEEN 0 AND 97 AS cancer_range
    FROM hcodes c
    LEFT JOIN code_rules r ON r.code = c.concept_code
),
comorb AS (
    SELECT
        patient_id,
        max(CASE WHEN disease = 'ischemic_heart_disease' THEN 1 ELSE 0 END) AS ischemic_heart_disease,
        max(CASE WHEN disease = 'atrial_fibrillation' THEN 1 ELSE 0 END) AS atrial_fibrillation,
        max(CASE WHEN disease = 'heart_failure' THEN 1 ELSE 0 END) AS heart_failure,
        max(CASE WHEN disease = 'pacemaker' THEN 1 ELSE 0 END) AS pacemaker,
        max(CASE WHEN disease = 'coronary_bypass' THEN 1 ELSE 0 END) AS coronary_bypass,
        max(CASE WHEN disease = 'chronic_kidney_disease' THEN 1 ELSE 0 END) AS chronic_kidney_disease,
        max(CASE WHEN disease = 'stroke_history' THEN 1 ELSE 0 END) AS stroke_history,
        max(CASE WHEN disease = 'cirrhosis' THEN 1 ELSE 0 END) AS cirrhosis,
        max(CASE WHEN disease = 'active_cancer' OR cancer_range THEN 1 ELSE 0 END) AS active_cancer,
        max(CASE WHEN disease = 'immunosuppression' THEN 1 ELSE 0 END) AS immunosuppression,
        max(CASE WHEN disease = 'dyslipidemia' THEN 1 ELSE 0 END) AS dyslipidemia,
        max(CASE WHEN disease = 'diabetes' THEN 1 ELSE 0 END) AS diabetes
    FROM code_disease
    GROUP BY patient_id
),
drug_rows AS (
    SELECT
        *,
        CAST(CASE WHEN starts_with(upper(coalesce(code_atc, '')), 'C07') THEN 1 ELSE 0 END AS TINYINT) AS beta_blocker,
        CAST(CASE WHEN starts_with(upper(coalesce(code_atc, '')), 'C09A') OR starts_with(upper(coalesce(code_atc, '')), 'C09B') THEN 1 ELSE 0 END AS TINYINT) AS acei,
        CAST(CASE WHEN (starts_with(upper(coalesce(code_atc, '')), 'C09C') OR starts_with(upper(coalesce(code_atc, '')), 'C09D'))
                   AND NOT starts_with(upper(coalesce(code_atc, '')), 'C09DX04') THEN 1 ELSE 0 END AS TINYINT) AS arb,
        CAST(CASE WHEN starts_with(upper(coalesce(code_atc, '')), 'C03DA') THEN 1 ELSE 0 END AS TINYINT) AS anti_aldosterone,
        CAST(CASE WHEN starts_with(upper(coalesce(code_atc, '')), 'C03CA01') THEN 1 ELSE 0 END AS TINYINT) AS furosemide
    FROM traitement
),
drugs AS (
    SELECT
        patient_id,
        max(beta_blocker) AS beta_blocker,
        max(acei) AS acei,
        max(arb) AS arb,
        max(anti_aldosterone) AS anti_aldosterone,
        max(furosemide) AS furosemide
    FROM drug_rows
    GROUP BY patient_id
),
people AS (
    SELECT DISTINCT patient_id, centre, gender, birth_date, internal_death_date, external_death_date, last_seen_date
    FROM patient
),
vital AS (
    SELECT
        patient_id,
        gender,
        birth_date,
        coalesce(external_death_date, internal_death_date) AS death_date,
        CAST(CASE WHEN coalesce(external_death_date, internal_death_date) IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS death_flag
    FROM people
),
ages AS (
    SELECT
        i.patient_id,
        CAST(floor(trunc((epoch_us(i.hosp_admission_datetime) - epoch_us(CAST(p.birth_date AS TIMESTAMP))) / 86400000000.0) / 365.25) AS INTEGER) AS age_at_admission
    FROM idx i
    LEFT JOIN people p ON p.patient_id = i.patient_id
),
charlson_rules AS (
    SELECT * FROM score_codes WHERE score = 'charlson'
),
charlson_weights AS (
    SELECT condition, max(weight) AS w1987, max(weight_2011) AS w2011, max(overrides) AS overrides
    FROM charlson_rules
    GROUP BY condition
),
charlson_present AS (
    SELECT DISTINCT c.patient_id, r.condition
    FROM hcodes c
    JOIN (SELECT DISTINCT code_prefix, condition FROM charlson_rules) r ON starts_with(c.concept_code, r.code_prefix)
),
charlson_kept AS (
    SELECT p.patient_id, w.condition, w.w1987, w.w2011
    FROM charlson_present p
    JOIN charlson_weights w ON w.condition = p.condition
    WHERE NOT EXISTS (
        SELECT 1
        FROM charlson_present q
        JOIN charlson_weights qw ON qw.condition = q.condition
        WHERE q.patient_id = p.patient_id AND qw.overrides = p.condition
    )
),
charlson AS (
    SELECT
        patient_id,
        CAST(round(sum(coalesce(w1987, 0))) AS INTEGER) AS charlson_1987,
        CAST(round(sum(coalesce(w2011, 0))) AS INTEGER) AS charlson_2011
    FROM charlson_kept
    GROUP BY patient_id
),
hfrs AS (
    SELECT c.patient_id, sum(h.tenths) / 10.0 AS hfrs_score
    FROM (SELECT DISTINCT patient_id, substr(concept_code, 1, 3) AS code3 FROM hcodes) c
    JOIN (SELECT DISTINCT code_prefix, CAST(round(weight * 10) AS BIGINT) AS tenths FROM score_codes WHERE score = 'hfrs') h
        ON h.code_prefix = c.code3
    GROUP BY c.patient_id
),
cohort AS (
    SELECT
        i.patient_id,
        i.hosp_id,
        i.centre,
        i.hosp_admission_datetime,
        i.hosp_discharge_datetime,
        i.inclusion_flag,
        i.icu_stay_flag,
        CAST(coalesce(c.ischemic_heart_disease, 0) AS TINYINT) AS ischemic_heart_disease,
        CAST(coalesce(c.atrial_fibrillation, 0) AS TINYINT) AS atrial_fibrillation,
        CAST(coalesce(c.heart_failure, 0) AS TINYINT) AS heart_failure,
        CAST(coalesce(c.pacemaker, 0) AS TINYINT) AS pacemaker,
        CAST(coalesce(c.coronary_bypass, 0) AS TINYINT) AS coronary_bypass,
        CAST(coalesce(c.chronic_kidney_disease, 0) AS TINYINT) AS chronic_kidney_disease,
        CAST(coalesce(c.stroke_history, 0) AS TINYINT) AS stroke_history,
        CAST(coalesce(c.cirrhosis, 0) AS TINYINT) AS cirrhosis,
        CAST(coalesce(c.active_cancer, 0) AS TINYINT) AS active_cancer,
        CAST(coalesce(c.immunosuppression, 0) AS TINYINT) AS immunosuppression,
        CAST(coalesce(c.dyslipidemia, 0) AS TINYINT) AS dyslipidemia,
        CAST(coalesce(c.diabetes, 0) AS TINYINT) AS diabetes,
        CAST(coalesce(d.beta_blocker, 0) AS TINYINT) AS beta_blocker,
        CAST(coalesce(d.acei, 0) AS TINYINT) AS acei,
        CAST(coalesce(d.arb, 0) AS TINYINT) AS arb,
        CAST(coalesce(d.anti_aldosterone, 0) AS TINYINT) AS anti_aldosterone,
        CAST(coalesce(d.furosemide, 0) AS TINYINT) AS furosemide,
        v.gender,
        v.birth_date,
        v.death_date,
        a.age_at_admission,
        CAST(coalesce(ch.charlson_1987, 0) AS INTEGER) AS charlson_score,
        CAST(coalesce(hf.hfrs_score, 0.0) AS DOUBLE) AS hfrs_score,
        CAST(coalesce(d.beta_blocker, 0) + greatest(coalesce(d.acei, 0), coalesce(d.arb, 0)) + coalesce(d.anti_aldosterone, 0) AS INTEGER) AS omt_score,
        CAST(coalesce(v.death_flag, 0) AS TINYINT) AS death_flag
    FROM idx i
    LEFT JOIN comorb c ON c.patient_id = i.patient_id
    LEFT JOIN drugs d ON d.patient_id = i.patient_id
    LEFT JOIN vital v ON v.patient_id = i.patient_id
    LEFT JOIN ages a ON a.patient_id = i.patient_id
    LEFT JOIN charlson ch ON ch.patient_id = i.patient_id
    LEFT JOIN hfrs hf ON hf.patient_id = i.patient_id
),
groups AS (
    SELECT
        *,
        CAST(CASE WHEN ischemic_heart_disease + atrial_fibrillation + heart_failure + pacemaker + coronary_bypass + stroke_history >= 1 THEN 1 ELSE 0 END AS TINYINT) AS cv_history
    FROM cohort
),
calendar_raw AS (
    SELECT
        patient_id,
        CAST(date_diff('day', CAST(hosp_admission_datetime AS DATE), least(death_date, CAST(CAST(hosp_admission_datetime AS DATE) + INTERVAL 365 DAY AS DATE))) AS INTEGER) AS time,
        CAST(CASE WHEN death_date IS NOT NULL AND death_date < CAST(hosp_admission_datetime AS DATE) + INTERVAL 365 DAY THEN 1 ELSE 0 END AS TINYINT) AS event,
        icu_stay_flag,
        cv_history,
        omt_score,
        centre
    FROM groups
),
calendar AS (
    SELECT * FROM calendar_raw WHERE time IS NOT NULL AND time >= 0
)
