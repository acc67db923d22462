{cohort}
SELECT centre, unit_code, unit_name_norm, unit_group_norm, icu_unit FROM units
