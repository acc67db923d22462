{cohort},
rows_g AS (
    SELECT 'all' AS group_value, time, event FROM calendar
    UNION ALL
    SELECT CAST(icu_stay_flag AS VARCHAR), time, event FROM calendar WHERE icu_stay_flag IS NOT NULL
),
{km_groups}
