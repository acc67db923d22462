{cohort},
rows_g AS (SELECT CAST(cv_history AS VARCHAR) AS group_value, time, event FROM calendar WHERE icu_stay_flag = 1 AND cv_history IS NOT NULL),
{km_groups}
