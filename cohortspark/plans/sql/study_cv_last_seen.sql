{cohort},
base AS (
    SELECT g.cv_history, g.hosp_admission_datetime AS a, CAST(g.death_date AS TIMESTAMP) AS d, CAST(p.last_seen_date AS TIMESTAMP) AS s,
        g.hosp_admission_datetime + INTERVAL 365 DAY AS l
    FROM groups g LEFT JOIN people p ON p.patient_id = g.patient_id
),
rated AS (SELECT *, coalesce(d >= a AND d <= l, false) AS ev FROM base),
timed AS (
    SELECT cv_history,
        CAST(trunc((epoch_us(CASE WHEN ev THEN d ELSE least(s, l) END) - epoch_us(a)) / 86400000000.0) AS INTEGER) AS time,
        CASE WHEN ev THEN 1 ELSE 0 END AS event
    FROM rated
),
counts AS (
    SELECT cv_history, time, sum(event) AS deaths, count(*) AS n FROM timed
    WHERE time IS NOT NULL AND time >= 0 AND time <= 365 AND cv_history IS NOT NULL GROUP BY cv_history, time
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY cv_history ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM counts
)
SELECT cv_history, time,
    CAST(product(1.0 - deaths / at_risk) OVER (PARTITION BY cv_history ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS survival
FROM risk
