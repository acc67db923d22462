"""A small hospital group made up for the tests: every input table, built in memory.

The eight patients, their stays, codes and drugs are invented for these tests. Each stands for one
case: a death, a stay in intensive care, a missing history, a second inclusion. Score weights and
code meanings are the published ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cohortspark.sources.tables import INPUT_SCHEMAS

WARD, INTENSIVE = "310", "320"
UNITS = [
    ("lille", WARD, "Pneumologie B", "Médecine"),
    ("lille", INTENSIVE, "Réanimation polyvalente", "Soins aigus"),
    ("metz", WARD, "Soins intensifs de cardiologie", "Cardiologie"),
    ("metz", INTENSIVE, "Chirurgie digestive", "Chirurgie"),
]

# One entry per patient: identity and last news, drugs, then (admission, discharge, unit codes,
# inclusion flag, diagnoses) of each hospitalisation.
PEOPLE = {
    "a": dict(
        centre="lille", gender="F", born="1952-01-15", died="2016-06-03", seen="2016-06-03", drugs=["C07AG02", "C09CA06"],
        visits=[("2013-09-02 10", "2013-09-04 11", [WARD], 0, ["I48"]), ("2016-05-10 08", "2016-05-14 15", [WARD], 1, ["I214"])],
    ),
    "b": dict(
        centre="lille", gender="M", born="1944-09-20", died=None, seen="2018-12-31", drugs=["C09AA02"],
        visits=[("2016-01-05 09", "2016-01-20 09", [WARD], 0, ["N184", "E112"]), ("2017-02-01 20", "2017-02-21 10", [WARD, INTENSIVE], 1, [])],
    ),
    "c": dict(
        centre="metz", gender="F", born="1960-03-05", died="2016-02-28", seen="2016-02-20", drugs=[],
        visits=[("2015-11-20 00", "2015-11-25 12", [INTENSIVE], 1, [])],
    ),
    "d": dict(
        centre="lille", gender="F", born="1971-12-24", died=None, seen="2018-04-25", drugs=["C07AB12", "C09AA04", "C03DA04", "C03CA01"],
        visits=[("2017-06-11 14", "2017-06-12 14", [WARD], 0, ["I252", "I500"]), ("2018-01-15 06", "2018-01-17 16", [WARD], 1, [])],
    ),
    "e": dict(
        centre="metz", gender="M", born="1939-02-11", died="2014-11-11", seen="2014-11-11", drugs=["A02BC02"],
        visits=[("2012-04-01 07", "2012-04-30 18", [INTENSIVE], 0, ["C509"]), ("2014-08-03 10", "2014-08-09 10", [INTENSIVE], 1, [])],
    ),
    "f": dict(
        centre="metz", gender="M", born="1948-07-07", died="2021-03-12", seen="2021-03-12", drugs=["C03CA01"],
        visits=[("2018-10-10 22", "2018-10-19 09", [INTENSIVE], 0, ["I634"]), ("2019-03-12 17", "2019-03-29 13", [WARD], 1, [])],
    ),
    "g": dict(
        centre="lille", gender="M", born="1955-04-26", died=None, seen="2019-10-01", drugs=[],
        visits=[("2017-01-30 13", "2017-01-31 13", [WARD], 0, []), ("2017-10-01 12", "2017-10-08 17", [WARD], 1, [])],
    ),
    "h": dict(
        centre="lille", gender="F", born="1931-10-13", died="2014-01-04", seen="2014-01-04", drugs=["C07AB02"],
        visits=[
            ("2012-12-03 08", "2012-12-24 08", [WARD], 0, ["Z951"]),
            ("2013-06-18 09", "2013-06-28 09", [WARD], 1, []),
            ("2013-11-02 11", "2013-11-05 11", [WARD], 1, []),
        ],
    ),
}

DISEASE_CODES = {
    "atrial_fibrillation": "I48",
    "ischemic_heart_disease": "I252",
    "heart_failure": "I500",
    "coronary_bypass": "Z951",
    "stroke_history": "I634",
    "chronic_kidney_disease": "N184",
    "diabetes": "E112",
    "active_cancer": "",
}

# (score, condition, weight, weight of 2011, condition it overrides, code prefixes)
SCORE_RULES = [
    ("charlson", "myocardial_infarction", 1, 0, None, "I21 I252"),
    ("charlson", "heart_failure", 1, 2, None, "I50"),
    ("charlson", "cerebrovascular", 1, 0, None, "I63 I69"),
    ("charlson", "renal", 2, 1, None, "N18"),
    ("charlson", "diabetes_uncomplicated", 1, 0, None, "E119"),
    ("charlson", "diabetes_complicated", 2, 1, "diabetes_uncomplicated", "E112"),
    ("charlson", "malignancy", 2, 2, None, "C34 C50"),
    ("charlson", "metastatic_tumour", 6, 6, "malignancy", "C78"),
    ("hfrs", "N18", 1.4, None, None, "N18"),
    ("hfrs", "I69", 3.7, None, None, "I69"),
    ("hfrs", "F00", 7.1, None, None, "F00"),
]


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def fixture_tables(spark: SparkSession) -> dict:
    rows: dict[str, list] = {name: [] for name in INPUT_SCHEMAS}
    rows["unit_mapping"] = UNITS
    for pid, p in PEOPLE.items():
        rows["patient"].append((pid, p["centre"], p["gender"], _date(p["born"]), None, _date(p["died"]), _date(p["seen"])))
        for code in p["drugs"]:
            n = len(rows["traitement"])
            rows["traitement"].append((f"mention-{n}", None, None, pid, None, None, code, None, None, None, None, None))
        for visit, (admitted, left, unit_codes, included, codes) in enumerate(p["visits"]):
            start, end = (dt.datetime.strptime(t, "%Y-%m-%d %H") for t in (admitted, left))
            for unit in unit_codes:
                rows["stay"].append((pid, p["centre"], visit, start, end, len(rows["stay"]), unit, start, end, included))
            facts = [("CIM-10", code) for code in codes] + [("CCAM", "ZBQK002")] * included
            for terminology, code in facts:
                n = len(rows["document_data"])
                rows["document_data"].append((pid, p["centre"], visit, None, n, terminology, code, None, start, None, None, None))
    rows["disease_codes"] = [(disease, code, disease) for disease, code in DISEASE_CODES.items()]
    for score, condition, weight, weight_2011, overrides, prefixes in SCORE_RULES:
        for prefix in prefixes.split():
            later = None if weight_2011 is None else float(weight_2011)
            rows["score_codes"].append((score, condition, prefix, float(weight), later, overrides))
    return {name: spark.createDataFrame(data, INPUT_SCHEMAS[name]) for name, data in rows.items()}
