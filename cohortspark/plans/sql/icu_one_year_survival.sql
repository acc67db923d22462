{cohort},
counts AS (
    SELECT icu_stay_flag, time, sum(event) AS deaths, count(*) AS n FROM calendar WHERE icu_stay_flag IS NOT NULL GROUP BY icu_stay_flag, time
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY icu_stay_flag ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM counts
)
SELECT icu_stay_flag, CAST(sum(n) AS BIGINT) AS patients, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(product(1.0 - deaths / at_risk) AS DOUBLE) AS survival_365
FROM risk GROUP BY icu_stay_flag
