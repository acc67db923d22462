{cohort},
base AS (
    SELECT
        g.patient_id, g.icu_stay_flag, g.cv_history, g.omt_score,
        g.hosp_admission_datetime AS a,
        CAST(g.death_date AS TIMESTAMP) AS d,
        CAST(p.last_seen_date AS TIMESTAMP) AS s,
        g.hosp_admission_datetime + INTERVAL 365 DAY AS l
    FROM groups g
    LEFT JOIN people p ON p.patient_id = g.patient_id
),
rated AS (
    SELECT *, coalesce(d >= a AND d <= l, false) AS ev FROM base
),
timed AS (
    SELECT
        patient_id,
        CAST(trunc((epoch_us(CASE WHEN ev THEN d ELSE least(s, l) END) - epoch_us(a)) / 86400000000.0) AS INTEGER) AS time,
        CAST(CASE WHEN ev THEN 1 ELSE 0 END AS TINYINT) AS event,
        icu_stay_flag, cv_history, omt_score
    FROM rated
)
SELECT * FROM timed WHERE time IS NOT NULL AND time >= 0 AND time <= 365
