{cohort},
long AS (
    SELECT 'centre' AS column_name, CAST(centre AS VARCHAR) AS value FROM groups
    UNION ALL SELECT 'gender', CAST(gender AS VARCHAR) FROM groups
    UNION ALL SELECT 'icu_stay_flag', CAST(icu_stay_flag AS VARCHAR) FROM groups
    UNION ALL SELECT 'omt_score', CAST(omt_score AS VARCHAR) FROM groups
    UNION ALL SELECT 'death_flag', CAST(death_flag AS VARCHAR) FROM groups
    UNION ALL SELECT 'cv_history', CAST(cv_history AS VARCHAR) FROM groups
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS patients FROM long GROUP BY column_name, value
