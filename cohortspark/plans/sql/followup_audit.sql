{cohort},
unb AS (
    SELECT CAST(trunc((epoch_us(CAST(coalesce(g.death_date, p.last_seen_date) AS TIMESTAMP)) - epoch_us(g.hosp_admission_datetime)) / 86400000000.0) AS INTEGER) AS time
    FROM groups g LEFT JOIN people p ON p.patient_id = g.patient_id
),
ls_base AS (
    SELECT g.hosp_admission_datetime AS a, CAST(g.death_date AS TIMESTAMP) AS d, CAST(p.last_seen_date AS TIMESTAMP) AS s,
           g.hosp_admission_datetime + INTERVAL 365 DAY AS l
    FROM groups g LEFT JOIN people p ON p.patient_id = g.patient_id
),
ls AS (
    SELECT CAST(trunc((epoch_us(CASE WHEN coalesce(d >= a AND d <= l, false) THEN d ELSE least(s, l) END) - epoch_us(a)) / 86400000000.0) AS INTEGER) AS time
    FROM ls_base
),
audit AS (
    SELECT 'unbounded' AS rule, count(*) AS rows_before, count(*) FILTER (WHERE time IS NULL) AS missing_time,
           count(*) FILTER (WHERE time < 0) AS negative_time, count(*) FILTER (WHERE time = 0) AS zero_time,
           count(*) FILTER (WHERE time >= 0) AS rows_after
    FROM unb
    UNION ALL
    SELECT 'last_seen', count(*), count(*) FILTER (WHERE time IS NULL), count(*) FILTER (WHERE time < 0),
           count(*) FILTER (WHERE time = 0), count(*) FILTER (WHERE time >= 0 AND time <= 365)
    FROM ls
    UNION ALL
    SELECT 'calendar', count(*), count(*) FILTER (WHERE time IS NULL), count(*) FILTER (WHERE time < 0),
           count(*) FILTER (WHERE time = 0), count(*) FILTER (WHERE time >= 0)
    FROM calendar_raw
)
SELECT rule, CAST(rows_before AS BIGINT) AS rows_before, CAST(missing_time AS BIGINT) AS missing_time,
       CAST(negative_time AS BIGINT) AS negative_time, CAST(zero_time AS BIGINT) AS zero_time, CAST(rows_after AS BIGINT) AS rows_after
FROM audit
