{cohort},
counts AS (
    SELECT centre, time, sum(event) AS deaths, count(*) AS n FROM calendar WHERE centre IS NOT NULL GROUP BY centre, time
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY centre ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM counts
)
SELECT centre, CAST(sum(n) AS BIGINT) AS patients, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(product(1.0 - deaths / at_risk) AS DOUBLE) AS survival_365
FROM risk GROUP BY centre
