{cohort},
grp AS (SELECT CAST(g AS TINYINT) AS icu_stay_flag FROM (VALUES (0), (1)) v(g)),
ticks AS (SELECT k AS tick FROM (VALUES (0), (50), (100), (150), (200), (250), (300), (365)) v(k))
SELECT g.icu_stay_flag, CAST(t.tick AS INTEGER) AS tick,
    CAST((SELECT count(*) FROM calendar c WHERE c.icu_stay_flag = g.icu_stay_flag AND c.time > t.tick) AS BIGINT) AS at_risk,
    CAST((SELECT count(*) FROM calendar c WHERE c.icu_stay_flag = g.icu_stay_flag AND c.time <= t.tick AND c.event = 1) AS BIGINT) AS events,
    CAST((SELECT count(*) FROM calendar c WHERE c.icu_stay_flag = g.icu_stay_flag AND c.time <= t.tick AND c.event = 0) AS BIGINT) AS censored
FROM grp g, ticks t
