{cohort},
long AS (
    SELECT 'charlson_score' AS variable, CAST(charlson_score AS DOUBLE) AS x FROM cohort WHERE charlson_score IS NOT NULL
    UNION ALL SELECT 'hfrs_score', CAST(hfrs_score AS DOUBLE) FROM cohort WHERE hfrs_score IS NOT NULL
),
span AS (
    SELECT variable,
        CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM long GROUP BY variable
),
bins AS (
    SELECT s.variable, b.b AS bin, s.lo + (b.b - 1) * ((s.hi - s.lo) / 20.0) AS bin_start,
        CASE WHEN b.b = 20 THEN s.hi ELSE s.lo + b.b * ((s.hi - s.lo) / 20.0) END AS bin_end
    FROM span s, range(1, 21) b(b)
)
SELECT b.variable, CAST(b.bin AS INTEGER) AS bin, b.bin_start, b.bin_end,
    CAST((SELECT count(*) FROM long l WHERE l.variable = b.variable AND l.x >= b.bin_start AND (l.x < b.bin_end OR (b.bin = 20 AND l.x <= b.bin_end))) AS BIGINT) AS patients
FROM bins b
