{cohort},
g AS (SELECT * FROM (VALUES ('0'), ('1'), ('All')) v(icu_group)),
o AS (SELECT * FROM (VALUES ('censored'), ('death'), ('All')) v(outcome))
SELECT g.icu_group, o.outcome,
    CAST((SELECT count(*) FROM calendar c
          WHERE (g.icu_group = 'All' OR CAST(c.icu_stay_flag AS VARCHAR) = g.icu_group)
            AND (o.outcome = 'All' OR (o.outcome = 'death' AND c.event = 1) OR (o.outcome = 'censored' AND c.event = 0))) AS BIGINT) AS count
FROM g, o
