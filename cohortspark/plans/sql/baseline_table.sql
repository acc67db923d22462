{cohort},
{binary:3},
cont_long AS (
    SELECT s.stratum, b.ordinal, b.variable, b.x
    FROM strata s,
    LATERAL (SELECT * FROM (VALUES (2, 'age_at_admission', CAST(s.age_at_admission AS DOUBLE)), (3, 'charlson_score', CAST(s.charlson_score AS DOUBLE)),
        (4, 'hfrs_score', s.hfrs_score)) v(ordinal, variable, x)) b
    WHERE b.x IS NOT NULL
),
cont_stats AS (
    SELECT stratum, ordinal, variable, quantile_cont(x, 0.5) AS median, list_sort(list(x)) AS xs, count(*) AS n
    FROM cont_long GROUP BY stratum, ordinal, variable
),
cont_cells AS (
    SELECT ordinal, variable, stratum,
        format('{:.1f}', median) || ' [' || format('{:.1f}', xs[CAST(floor((n - 1) * 0.25 + 0.5) AS BIGINT) + 1]) || '-'
            || format('{:.1f}', xs[CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT) + 1]) || ']' AS text
    FROM cont_stats
),
all_cells AS (
    SELECT * FROM cells
    UNION ALL SELECT * FROM cont_cells
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, variable,
    max(text) FILTER (WHERE stratum = 'whole') AS whole,
    max(text) FILTER (WHERE stratum = 'non_icu') AS non_icu,
    max(text) FILTER (WHERE stratum = 'icu') AS icu
FROM all_cells
GROUP BY ordinal, variable
