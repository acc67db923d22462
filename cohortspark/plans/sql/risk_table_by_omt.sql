{cohort},
grp AS (SELECT DISTINCT omt_score FROM calendar WHERE omt_score IS NOT NULL),
ticks AS (SELECT k AS tick FROM (VALUES (0), (50), (100), (150), (200), (250), (300), (350), (365)) v(k))
SELECT g.omt_score, CAST(t.tick AS INTEGER) AS tick,
    CAST((SELECT count(*) FROM calendar c WHERE c.omt_score = g.omt_score AND c.time > t.tick) AS BIGINT) AS at_risk,
    CAST((SELECT count(*) FROM calendar c WHERE c.omt_score = g.omt_score AND c.time <= t.tick AND c.event = 1) AS BIGINT) AS events,
    CAST((SELECT count(*) FROM calendar c WHERE c.omt_score = g.omt_score AND c.time <= t.tick AND c.event = 0) AS BIGINT) AS censored
FROM grp g, ticks t
