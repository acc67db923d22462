strata AS (
    SELECT 'whole' AS stratum, c.* FROM cohort c
    UNION ALL SELECT 'non_icu', c.* FROM cohort c WHERE icu_stay_flag = 0
    UNION ALL SELECT 'icu', c.* FROM cohort c WHERE icu_stay_flag = 1
),
names AS (SELECT * FROM (VALUES ('whole'), ('non_icu'), ('icu')) v(stratum)),
sizes AS (
    SELECT n.stratum, count(s.patient_id) AS rows FROM names n LEFT JOIN strata s ON s.stratum = n.stratum GROUP BY n.stratum
),
binary_long AS (
    SELECT s.stratum, b.ordinal, b.variable, b.v
    FROM strata s,
    LATERAL (SELECT * FROM (VALUES
        (2, 'ischemic_heart_disease', s.ischemic_heart_disease), (3, 'atrial_fibrillation', s.atrial_fibrillation),
        (4, 'heart_failure', s.heart_failure), (5, 'pacemaker', s.pacemaker), (6, 'coronary_bypass', s.coronary_bypass),
        (7, 'stroke_history', s.stroke_history), (8, 'beta_blocker', s.beta_blocker), (9, 'acei', s.acei), (10, 'arb', s.arb),
        (11, 'anti_aldosterone', s.anti_aldosterone)) v(ordinal, variable, v)) b
),
binary_vars AS (
    SELECT * FROM (VALUES (2, 'ischemic_heart_disease'), (3, 'atrial_fibrillation'), (4, 'heart_failure'), (5, 'pacemaker'),
        (6, 'coronary_bypass'), (7, 'stroke_history'), (8, 'beta_blocker'), (9, 'acei'), (10, 'arb'), (11, 'anti_aldosterone')) v(ordinal, variable)
),
binary_cells AS (
    SELECT bv.ordinal, bv.variable, z.stratum,
        (SELECT count(*) FROM binary_long l WHERE l.variable = bv.variable AND l.stratum = z.stratum AND l.v = 1) AS n,
        z.rows
    FROM binary_vars bv, sizes z
),
cells AS (
    SELECT 1 AS ordinal, 'Patients' AS variable, stratum, CAST(rows AS VARCHAR) AS text FROM sizes
    UNION ALL
    SELECT ordinal + {shift}, variable, stratum,
        CAST(n AS VARCHAR) || ' (' || format('{:.1f}', CASE WHEN rows > 0 THEN n * 100.0 / rows ELSE 0.0 END) || '%)'
    FROM binary_cells
)
