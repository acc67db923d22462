{cohort}
    SELECT 'patient_id' AS column_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'hosp_id' AS column_name, CAST(count(*) FILTER (WHERE hosp_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'centre' AS column_name, CAST(count(*) FILTER (WHERE centre IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'hosp_admission_datetime' AS column_name, CAST(count(*) FILTER (WHERE hosp_admission_datetime IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'hosp_discharge_datetime' AS column_name, CAST(count(*) FILTER (WHERE hosp_discharge_datetime IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'inclusion_flag' AS column_name, CAST(count(*) FILTER (WHERE inclusion_flag IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'icu_stay_flag' AS column_name, CAST(count(*) FILTER (WHERE icu_stay_flag IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'ischemic_heart_disease' AS column_name, CAST(count(*) FILTER (WHERE ischemic_heart_disease IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'atrial_fibrillation' AS column_name, CAST(count(*) FILTER (WHERE atrial_fibrillation IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'heart_failure' AS column_name, CAST(count(*) FILTER (WHERE heart_failure IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'pacemaker' AS column_name, CAST(count(*) FILTER (WHERE pacemaker IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'coronary_bypass' AS column_name, CAST(count(*) FILTER (WHERE coronary_bypass IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'chronic_kidney_disease' AS column_name, CAST(count(*) FILTER (WHERE chronic_kidney_disease IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'stroke_history' AS column_name, CAST(count(*) FILTER (WHERE stroke_history IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'cirrhosis' AS column_name, CAST(count(*) FILTER (WHERE cirrhosis IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'active_cancer' AS column_name, CAST(count(*) FILTER (WHERE active_cancer IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'immunosuppression' AS column_name, CAST(count(*) FILTER (WHERE immunosuppression IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'dyslipidemia' AS column_name, CAST(count(*) FILTER (WHERE dyslipidemia IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'diabetes' AS column_name, CAST(count(*) FILTER (WHERE diabetes IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'beta_blocker' AS column_name, CAST(count(*) FILTER (WHERE beta_blocker IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'acei' AS column_name, CAST(count(*) FILTER (WHERE acei IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'arb' AS column_name, CAST(count(*) FILTER (WHERE arb IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'anti_aldosterone' AS column_name, CAST(count(*) FILTER (WHERE anti_aldosterone IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'furosemide' AS column_name, CAST(count(*) FILTER (WHERE furosemide IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'birth_date' AS column_name, CAST(count(*) FILTER (WHERE birth_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'death_date' AS column_name, CAST(count(*) FILTER (WHERE death_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'age_at_admission' AS column_name, CAST(count(*) FILTER (WHERE age_at_admission IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'charlson_score' AS column_name, CAST(count(*) FILTER (WHERE charlson_score IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'hfrs_score' AS column_name, CAST(count(*) FILTER (WHERE hfrs_score IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'omt_score' AS column_name, CAST(count(*) FILTER (WHERE omt_score IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
UNION ALL
    SELECT 'death_flag' AS column_name, CAST(count(*) FILTER (WHERE death_flag IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM cohort
