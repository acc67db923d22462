{cohort},
months AS (SELECT m FROM range(1, 13) r(m)),
rows_m AS (SELECT greatest(1, CAST(ceil(12.0 * time / 365.0) AS INTEGER)) AS month, event FROM calendar)
SELECT CAST(m.m AS INTEGER) AS month,
    CAST((SELECT count(*) FROM rows_m r WHERE r.month >= m.m) AS BIGINT) AS at_risk,
    CAST((SELECT count(*) FROM rows_m r WHERE r.month = m.m AND r.event = 1) AS BIGINT) AS observed,
    CAST((SELECT count(*) FROM rows_m r WHERE r.month = m.m AND r.event = 0) AS BIGINT) AS censored,
    CAST((SELECT count(*) FROM rows_m r WHERE r.month = m.m) AS BIGINT) AS removed
FROM months m
