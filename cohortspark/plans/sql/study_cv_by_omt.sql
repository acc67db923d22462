{cohort},
rows_g AS (SELECT CAST(omt_score AS VARCHAR) AS group_value, time, event FROM calendar WHERE cv_history = 1 AND omt_score IS NOT NULL),
{km_groups}
