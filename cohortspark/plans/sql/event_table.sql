{cohort},
counts AS (
    SELECT icu_stay_flag, time, sum(event) AS deaths, count(*) AS n FROM calendar GROUP BY icu_stay_flag, time
)
SELECT
    icu_stay_flag, time,
    CAST(deaths AS BIGINT) AS deaths,
    CAST(n - deaths AS BIGINT) AS censored,
    CAST(sum(n) OVER (PARTITION BY icu_stay_flag ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS at_risk
FROM counts
