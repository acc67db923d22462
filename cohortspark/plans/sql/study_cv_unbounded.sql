{cohort},
unbounded AS (
    SELECT
        g.cv_history,
        CAST(trunc((epoch_us(CAST(coalesce(g.death_date, p.last_seen_date) AS TIMESTAMP)) - epoch_us(g.hosp_admission_datetime)) / 86400000000.0) AS INTEGER) AS time,
        CASE WHEN g.death_date IS NOT NULL THEN 1 ELSE 0 END AS event
    FROM groups g
    LEFT JOIN people p ON p.patient_id = g.patient_id
),
counts AS (
    SELECT cv_history, time, sum(event) AS deaths, count(*) AS n FROM unbounded
    WHERE time IS NOT NULL AND time >= 0 AND cv_history IS NOT NULL GROUP BY cv_history, time
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY cv_history ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM counts
)
SELECT cv_history, time,
    CAST(product(1.0 - deaths / at_risk) OVER (PARTITION BY cv_history ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS survival
FROM risk
