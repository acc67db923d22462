SELECT DISTINCT disease, code FROM disease_codes WHERE code <> ''
