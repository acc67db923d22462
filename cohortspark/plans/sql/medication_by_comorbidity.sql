{cohort},
d AS (
    SELECT * FROM (VALUES ('ischemic_heart_disease'), ('atrial_fibrillation'), ('heart_failure'), ('pacemaker'), ('coronary_bypass'), ('stroke_history')) v(disease)
),
long AS (
    SELECT d.disease, c.*,
        CASE d.disease WHEN 'ischemic_heart_disease' THEN c.ischemic_heart_disease WHEN 'atrial_fibrillation' THEN c.atrial_fibrillation
            WHEN 'heart_failure' THEN c.heart_failure WHEN 'pacemaker' THEN c.pacemaker WHEN 'coronary_bypass' THEN c.coronary_bypass
            ELSE c.stroke_history END AS has
    FROM d LEFT JOIN cohort c ON true
)
SELECT disease,
    CAST(count(*) FILTER (WHERE has = 1) AS BIGINT) AS patients,
    CASE WHEN count(patient_id) > 0 THEN 100.0 * count(*) FILTER (WHERE has = 1) / count(patient_id) ELSE 0.0 END AS pct_of_cohort,
    coalesce(100.0 * count(*) FILTER (WHERE has = 1 AND beta_blocker = 1) / nullif(count(*) FILTER (WHERE has = 1), 0), 0.0) AS pct_beta_blocker,
    coalesce(100.0 * count(*) FILTER (WHERE has = 1 AND acei = 1) / nullif(count(*) FILTER (WHERE has = 1), 0), 0.0) AS pct_acei,
    coalesce(100.0 * count(*) FILTER (WHERE has = 1 AND arb = 1) / nullif(count(*) FILTER (WHERE has = 1), 0), 0.0) AS pct_arb,
    coalesce(100.0 * count(*) FILTER (WHERE has = 1 AND anti_aldosterone = 1) / nullif(count(*) FILTER (WHERE has = 1), 0), 0.0) AS pct_anti_aldosterone,
    coalesce(100.0 * count(*) FILTER (WHERE has = 1 AND furosemide = 1) / nullif(count(*) FILTER (WHERE has = 1), 0), 0.0) AS pct_furosemide,
    CAST(min(omt_score) FILTER (WHERE has = 1) AS INTEGER) AS omt_min,
    CAST(max(omt_score) FILTER (WHERE has = 1) AS INTEGER) AS omt_max
FROM long
GROUP BY disease
