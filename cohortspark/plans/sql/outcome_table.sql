{cohort},
per_group AS (
    SELECT coalesce(CAST(icu_stay_flag AS VARCHAR), 'null') AS group_value, count(*) FILTER (WHERE event = 1) AS events, count(*) FILTER (WHERE event = 0) AS censored
    FROM calendar GROUP BY 1
),
all_rows AS (
    SELECT * FROM per_group
    UNION ALL
    SELECT 'total', coalesce(sum(events), 0), coalesce(sum(censored), 0) FROM per_group
)
SELECT group_value, CAST(events AS BIGINT) AS events, CAST(censored AS BIGINT) AS censored, CAST(events + censored AS BIGINT) AS total,
    CASE WHEN events + censored > 0 THEN 100.0 * events / (events + censored) END AS death_pct
FROM all_rows
