{cohort},
long AS (
    SELECT 'age_at_admission' AS variable, CAST(age_at_admission AS DOUBLE) AS x FROM cohort
    UNION ALL SELECT 'charlson_score', CAST(charlson_score AS DOUBLE) FROM cohort
    UNION ALL SELECT 'hfrs_score', CAST(hfrs_score AS DOUBLE) FROM cohort
),
vars AS (SELECT * FROM (VALUES ('age_at_admission'), ('charlson_score'), ('hfrs_score')) v(variable))
SELECT v.variable, CAST(count(l.x) AS BIGINT) AS count, avg(l.x) AS mean,
    CASE WHEN count(l.x) >= 2 THEN stddev_samp(l.x) END AS std, min(l.x) AS min,
    quantile_cont(l.x, 0.25) AS q25, quantile_cont(l.x, 0.5) AS q50, quantile_cont(l.x, 0.75) AS q75, max(l.x) AS max
FROM vars v LEFT JOIN long l ON l.variable = v.variable
GROUP BY v.variable
