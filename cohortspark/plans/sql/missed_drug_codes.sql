{cohort},
mention AS (
    SELECT DISTINCT ent_id, patient_id, code_atc,
        nullif(regexp_replace(upper(code_atc), '[\s\p{Z}\x{85}]+', '', 'g'), '') AS clean,
        nullif(trim(regexp_replace(lower(ent_name), '[\s\p{Z}\x{85}]+', ' ', 'g')), '') AS name
    FROM traitement
),
known AS (
    SELECT name, clean AS code
    FROM mention
    WHERE name IS NOT NULL AND clean IS NOT NULL
    GROUP BY name, clean
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, clean) = 1
),
named AS (
    SELECT m.name, k.code
    FROM (SELECT DISTINCT name FROM mention WHERE clean IS NULL) m
    JOIN known k ON m.name = k.name OR starts_with(m.name, k.name || ' ')
    QUALIFY row_number() OVER (PARTITION BY m.name ORDER BY length(k.name) DESC) = 1
),
recovered AS (
    SELECT m.ent_id, m.patient_id, m.code_atc, coalesce(m.clean, n.code) AS recovered_code
    FROM mention m
    LEFT JOIN named n ON n.name = m.name
),
classed AS (
    SELECT *,
        CASE
            WHEN starts_with(recovered_code, 'C07') THEN 'beta_blocker'
            WHEN starts_with(recovered_code, 'C09A') OR starts_with(recovered_code, 'C09B') THEN 'acei'
            WHEN (starts_with(recovered_code, 'C09C') OR starts_with(recovered_code, 'C09D')) AND NOT starts_with(recovered_code, 'C09DX04') THEN 'arb'
            WHEN starts_with(recovered_code, 'C03DA') THEN 'anti_aldosterone'
            WHEN starts_with(recovered_code, 'C03CA01') THEN 'furosemide'
        END AS drug_class
    FROM recovered
)
SELECT c.ent_id, c.patient_id, c.code_atc, c.recovered_code, c.drug_class,
    CASE c.drug_class WHEN 'beta_blocker' THEN 1 - d.beta_blocker WHEN 'acei' THEN 1 - d.acei WHEN 'arb' THEN 1 - d.arb
        WHEN 'anti_aldosterone' THEN 1 - d.anti_aldosterone ELSE 1 - d.furosemide END AS patient_unflagged
FROM classed c
JOIN drugs d ON d.patient_id = c.patient_id
WHERE c.drug_class IS NOT NULL
    AND c.ent_id NOT IN (SELECT ent_id FROM drug_rows WHERE beta_blocker + acei + arb + anti_aldosterone + furosemide > 0)
