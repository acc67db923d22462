{cohort},
counts AS (
    SELECT cv_history, omt_score, time, sum(event) AS deaths, count(*) AS n
    FROM calendar WHERE cv_history IS NOT NULL AND omt_score IS NOT NULL
    GROUP BY cv_history, omt_score, time
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY cv_history, omt_score ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
    FROM counts
)
SELECT cv_history, omt_score, CAST(sum(n) AS BIGINT) AS patients, CAST(sum(deaths) AS BIGINT) AS deaths,
    CAST(product(1.0 - deaths / at_risk) AS DOUBLE) AS survival_365
FROM risk GROUP BY cv_history, omt_score
