{cohort},
counts AS (
    SELECT time, sum(event) AS deaths, count(*) AS n FROM calendar GROUP BY time
    UNION ALL
    SELECT 0, 0, 0 WHERE (SELECT min(time) FROM calendar) > 0
),
risk AS (
    SELECT time, deaths, n - deaths AS censored,
           sum(n) OVER (ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
    FROM counts
),
curve AS (
    SELECT *,
        product(1.0 - deaths / at_risk) OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
        sum(CASE WHEN at_risk > deaths THEN deaths / (at_risk * (at_risk - deaths)) ELSE 0 END)
            OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM risk
)
SELECT time, CAST(at_risk AS BIGINT) AS at_risk, CAST(deaths AS BIGINT) AS deaths, CAST(censored AS BIGINT) AS censored,
    s AS survival,
    CASE WHEN s <= 0 OR s >= 1 THEN s ELSE pow(s, exp(1.959964 * sqrt(g) / abs(ln(s)))) END AS lower,
    CASE WHEN s <= 0 OR s >= 1 THEN s ELSE pow(s, exp(-1.959964 * sqrt(g) / abs(ln(s)))) END AS upper
FROM curve
