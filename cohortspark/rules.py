"""Study constants: the rules that decide ICU units, drug classes, diseases and report layouts.

Every operator takes these as default arguments, so a study can pass its own lists instead.
"""

from __future__ import annotations

# Accented characters folded before unit names are matched, and their plain replacements, in order.
ACCENTS_FROM = "éèêëàâçïîôùû"
ACCENTS_TO = "eeeeaaciiouu"

# Adult intensive-care vocabulary, matched on normalised unit names and groups.
ICU_SUBSTRINGS = [
    "reanimation",
    "soins intensifs",
    "soin intensif",
    "surveillance continue",
    "soins critiques",
    "soin critique",
]
ICU_WORDS = ["rea", "usi", "usc", "usic", "usinv"]

# Paediatric vocabulary; a paediatric match in the name or the group excludes the unit.
PAEDIATRIC_SUBSTRINGS = ["pediatr", "neonat", "enfant", "nourrisson"]
PAEDIATRIC_WORDS = ["ped", "neona"]

# The twelve chronic diseases flagged from history diagnoses, in report order.
DISEASES = [
    "ischemic_heart_disease",
    "atrial_fibrillation",
    "heart_failure",
    "pacemaker",
    "coronary_bypass",
    "chronic_kidney_disease",
    "stroke_history",
    "cirrhosis",
    "active_cancer",
    "immunosuppression",
    "dyslipidemia",
    "diabetes",
]

# The six diseases that make up cardiovascular history.
CV_DISEASES = [
    "ischemic_heart_disease",
    "atrial_fibrillation",
    "heart_failure",
    "pacemaker",
    "coronary_bypass",
    "stroke_history",
]

# Disease defined by a code range rather than by listed codes: upper-case C followed by a two-digit
# number from 0 to 97 (C00 to C97).
CANCER_DISEASE = "active_cancer"
CANCER_LETTER = "C"
CANCER_RANGE = (0, 97)

# Drug classes from ATC codes: (flag, prefixes that match, prefixes that exclude a match).
DRUG_RULES = [
    ("beta_blocker", ["C07"], []),
    ("acei", ["C09A", "C09B"], []),
    ("arb", ["C09C", "C09D"], ["C09DX04"]),
    ("anti_aldosterone", ["C03DA"], []),
    ("furosemide", ["C03CA01"], []),
]
DRUGS = [name for name, _, _ in DRUG_RULES]

# Drug classes shown in the baseline table (furosemide is not part of the therapy score).
BASELINE_DRUGS = ["beta_blocker", "acei", "arb", "anti_aldosterone"]

# Continuous variables of the baseline table, in order.
BASELINE_CONTINUOUS = ["age_at_admission", "charlson_score", "hfrs_score"]

# Charlson age points: (lowest age of the band, points), highest band first.
CHARLSON_AGE_POINTS = [(80, 4), (70, 3), (60, 2), (50, 1)]

# Terminology value that marks diagnosis codes, and its lower-case spelling also accepted.
DIAGNOSIS_TERMINOLOGY = "CIM-10"
DIAGNOSIS_TERMINOLOGY_LOWER = "cim10"

# Terminology value of laboratory results, in any casing.
LAB_TERMINOLOGY = "loinc"

# Follow-up horizon of the one-year studies, in days.
HORIZON_DAYS = 365

# Day ticks under the survival plots; the therapy-score plots add day 350.
RISK_TICKS = [0, 50, 100, 150, 200, 250, 300, 365]
RISK_TICKS_OMT = [0, 50, 100, 150, 200, 250, 300, 350, 365]

# Therapy score values listed in score distributions (4 cannot occur but is kept in the grid).
OMT_GRID = [0, 1, 2, 3, 4]

# Number of life-table intervals over the horizon.
LIFE_TABLE_INTERVALS = 12

# Number of equal-width histogram bins.
HISTOGRAM_BINS = 20

# Two-sided 95% normal quantile used by confidence bands and intervals.
Z_95 = 1.959964
