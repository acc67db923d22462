"""Reports and studies of the made-up hospital group, with values worked out by hand from its patients.

The eight patients are listed in ``tests/fixture_tables.py``. Cardiovascular history: a, d, f and h.
Intensive care: b and f. One-year follow-up in days: a dies after 24, c and e after 100, h after 200.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.cohort import COHORT_COLUMNS
from cohortspark.plans import jobs
from cohortspark.session import work_path
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("hospital"))
    tables = fixture_tables(spark)
    unit = tables["unit_mapping"]
    # a unit listed twice, and one without a code
    tables["unit_mapping"] = unit.union(unit.limit(1)).union(unit.limit(1).withColumn("unit_code", F.lit(None).cast("string")))
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return {tuple(row) for row in df.collect()}


def test_drugs_by_disease(spark, folder):
    table = {(r.disease, r.drug): (r.patients, r.pct) for r in jobs.treatment_prevalence_matrix(spark, folder).collect()}
    assert set(table) == {(disease, drug) for disease in rules.DISEASES for drug in rules.DRUGS}
    taken = {
        "atrial_fibrillation": ["beta_blocker", "arb"], "chronic_kidney_disease": ["acei"], "diabetes": ["acei"],
        "ischemic_heart_disease": ["beta_blocker", "acei", "anti_aldosterone", "furosemide"],
        "heart_failure": ["beta_blocker", "acei", "anti_aldosterone", "furosemide"],
        "active_cancer": [], "stroke_history": ["furosemide"], "coronary_bypass": ["beta_blocker"],
    }
    for (disease, drug), cell in table.items():
        assert cell == (int(disease in taken), 100.0 * (drug in taken.get(disease, []))), (disease, drug)


def test_share_of_patients_with_a_drug(spark):
    """Two of three patients with diabetes take a beta blocker."""
    from cohortspark.operators import describe

    flags = {name: F.lit(0) for name in [*rules.DISEASES, *rules.DRUGS]}
    cohort = spark.range(4).withColumns({**flags, "diabetes": (F.col("id") > 0).cast("int"), "beta_blocker": (F.col("id") < 3).cast("int")})
    table = {(r.disease, r.drug): (r.patients, r.pct) for r in describe.treatment_prevalence_matrix(cohort).collect()}
    assert table["diabetes", "beta_blocker"] == (3, pytest.approx(200 / 3))
    assert table["diabetes", "acei"] == (3, 0.0) and table["stroke_history", "beta_blocker"] == (0, 0.0)


def test_ages_and_scores(spark, folder):
    found = {r.variable: tuple(r)[1:] for r in jobs.describe_scores(spark, folder).collect()}
    # ages 46 55 62 64 70 72 75 81; Charlson 0 0 0 0 1 2 2 4; frailty seven times 0 and 1.4
    assert found == {
        "age_at_admission": pytest.approx((8, 65.625, math.sqrt(897.875 / 7), 46, 60.25, 67, 72.75, 81)),
        "charlson_score": pytest.approx((8, 1.125, math.sqrt(14.875 / 7), 0, 0, 0.5, 2, 4)),
        "hfrs_score": pytest.approx((8, 0.175, math.sqrt(1.715 / 7), 0, 0, 0, 0, 1.4)),
    }


def test_missing_values_of_the_cohort(spark, folder):
    """Three patients are alive; nothing else is unknown."""
    assert rows(jobs.cohort_null_counts(spark, folder)) == {(c, 3 if c == "death_date" else 0, 8) for c in COHORT_COLUMNS}


def test_patients_per_value(spark, folder):
    expected = {
        "centre": {"lille": 5, "metz": 3}, "gender": {"F": 4, "M": 4}, "icu_stay_flag": {"0": 6, "1": 2},
        "omt_score": {"0": 4, "1": 2, "2": 1, "3": 1}, "death_flag": {"0": 3, "1": 5}, "cv_history": {"0": 4, "1": 4},
    }
    assert rows(jobs.cohort_value_counts(spark, folder)) == {(c, value, n) for c, counts in expected.items() for value, n in counts.items()}


def test_points_for_age(spark, folder):
    assert rows(jobs.charlson_age_points(spark, folder)) == {(46, 0, 1), (55, 1, 1), (62, 2, 1), (64, 2, 1), (70, 3, 1), (72, 3, 1), (75, 3, 1), (81, 4, 1)}


def test_keys_of_the_inputs(spark, folder):
    """Seventeen unit stays of sixteen hospitalisations; eighteen facts; ten drug mentions."""
    assert rows(jobs.key_distinct_counts(spark, folder)) == {
        ("patient", "patient_id", 8, 8, 0, 8), ("stay", "stay_id", 17, 17, 0, 17), ("stay", "patient_id,hosp_id,centre", 17, 16, 0, 17),
        ("document_data", "document_data_id", 18, 18, 0, 18), ("traitement", "ent_id", 10, 10, 0, 10), ("unit_mapping", "centre,unit_code", 6, 4, 1, 5),
    }


def test_rows_of_the_cox_model(spark, folder):
    found = jobs.cox_input(spark, folder)
    assert found.columns == "patient_id time event omt_score furosemide omt_furosemide gender_code age_at_admission charlson_score hfrs_score".split()
    assert rows(found) == {
        ("a", 24, 1, 2, 0, 0, 0, 64, 0, 0.0), ("d", 365, 0, 3, 1, 3, 0, 46, 2, 0.0),
        ("f", 365, 0, 0, 1, 0, 1, 70, 1, 0.0), ("h", 200, 1, 1, 0, 0, 0, 81, 0, 0.0),
    }


@pytest.mark.parametrize("study, without, with_history", [
    (jobs.study_cv_unbounded, {99: 0.75, 100: 0.5, 697: 0.5, 729: 0.5}, {23: 0.75, 99: 0.75, 199: 0.375, 730: 0.0}),
    (jobs.study_cv_last_seen, {99: 0.75, 100: 0.5, 365: 0.5}, {23: 0.75, 99: 0.75, 199: 0.375, 365: 0.375}),
    (jobs.study_cv_calendar, {100: 0.5, 365: 0.5}, {24: 0.75, 200: 0.5, 365: 0.5}),
])
def test_curves_by_cardiovascular_history(spark, folder, study, without, with_history):
    found = {(r.cv_history, r.time): r.survival for r in study(spark, folder).collect()}
    assert found == pytest.approx({(group, t): s for group, curve in enumerate((without, with_history)) for t, s in curve.items()})


def curve(group, start, *days):
    """Expected rows of a group: (time, at risk, deaths, censored), with survival and its log-log band."""
    found, survival, spread = {(group, 0): (start, 0, 0, 1.0, 1.0, 1.0)}, 1.0, 0.0
    for time, at_risk, deaths, censored in days:
        survival *= 1 - deaths / at_risk
        if 0 < survival < 1:
            spread += deaths / (at_risk * (at_risk - deaths))
            width = 1.959964 * math.sqrt(spread) / abs(math.log(survival))
            low, high = survival ** math.exp(width), survival ** math.exp(-width)
        else:
            low = high = survival
        found[group, time] = (at_risk, deaths, censored, survival, low, high)
    return found


@pytest.mark.parametrize("study, expected", [
    (jobs.study_icu_by_cv, curve("0", 1, (365, 1, 0, 1)) | curve("1", 1, (365, 1, 0, 1))),
    (jobs.study_non_icu_by_cv, curve("0", 3, (100, 3, 2, 0), (365, 1, 0, 1)) | curve("1", 3, (24, 3, 1, 0), (200, 2, 1, 0), (365, 1, 0, 1))),
    (jobs.study_cv_by_omt, curve("0", 1, (365, 1, 0, 1)) | curve("1", 1, (200, 1, 1, 0)) | curve("2", 1, (24, 1, 1, 0)) | curve("3", 1, (365, 1, 0, 1))),
    (jobs.study_icu_cv_by_omt, curve("0", 1, (365, 1, 0, 1))),
])
def test_curves_within_a_population(spark, folder, study, expected):
    found = {(r.group_value, r.time): tuple(r)[2:] for r in study(spark, folder).collect()}
    assert set(found) == set(expected)
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=1e-6), key


def test_derived_tables_stay_with_their_source(spark, monkeypatch, tmp_path):
    """An address with a scheme means the same folder from every working directory."""
    before = work_path(spark, "cohort", "s3a://bucket/hospital/")
    monkeypatch.chdir(tmp_path)
    assert work_path(spark, "cohort", "s3a://bucket/hospital") == before
