{cohort},
unbounded AS (
    SELECT
        g.patient_id,
        CAST(trunc((epoch_us(CAST(coalesce(g.death_date, p.last_seen_date) AS TIMESTAMP)) - epoch_us(g.hosp_admission_datetime)) / 86400000000.0) AS INTEGER) AS time,
        CAST(CASE WHEN g.death_date IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS event,
        g.icu_stay_flag, g.cv_history, g.omt_score
    FROM groups g
    LEFT JOIN people p ON p.patient_id = g.patient_id
)
SELECT * FROM unbounded WHERE time IS NOT NULL AND time >= 0
