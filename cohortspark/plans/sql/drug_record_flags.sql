{cohort}
SELECT DISTINCT ent_id, patient_id, code_atc, beta_blocker, acei, arb, anti_aldosterone, furosemide FROM drug_rows
