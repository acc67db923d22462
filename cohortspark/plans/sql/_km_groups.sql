km_counts AS (
    SELECT group_value, time, sum(event) AS deaths, count(*) AS n FROM rows_g GROUP BY group_value, time
    UNION ALL
    SELECT group_value, 0, 0, 0 FROM rows_g GROUP BY group_value HAVING min(time) > 0
),
km_risk AS (
    SELECT group_value, time, deaths, n - deaths AS censored,
        sum(n) OVER (PARTITION BY group_value ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
    FROM km_counts
),
km_curve AS (
    SELECT *,
        product(1.0 - deaths / at_risk) OVER (PARTITION BY group_value ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
        sum(CASE WHEN at_risk > deaths THEN deaths / (at_risk * (at_risk - deaths)) ELSE 0 END)
            OVER (PARTITION BY group_value ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM km_risk
)
SELECT group_value, time, CAST(at_risk AS BIGINT) AS at_risk, CAST(deaths AS BIGINT) AS deaths, CAST(censored AS BIGINT) AS censored,
    s AS survival,
    CASE WHEN s <= 0 OR s >= 1 THEN s ELSE pow(s, exp(1.959964 * sqrt(g) / abs(ln(s)))) END AS lower,
    CASE WHEN s <= 0 OR s >= 1 THEN s ELSE pow(s, exp(-1.959964 * sqrt(g) / abs(ln(s)))) END AS upper
FROM km_curve
