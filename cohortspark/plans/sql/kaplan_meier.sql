{cohort},
counts AS (
    SELECT cv_history, time, sum(event) AS deaths, count(*) AS n FROM calendar WHERE cv_history IS NOT NULL GROUP BY cv_history, time
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY cv_history ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM counts
)
SELECT cv_history, time,
    CAST(product(1.0 - deaths / at_risk) OVER (PARTITION BY cv_history ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS survival
FROM risk
