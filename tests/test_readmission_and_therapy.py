"""Competing-risk regression, therapy that starts during follow-up, the scan of diagnoses and the kept
cohort, against plain Python on patients made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import competing_risks, diagnosis_scan, inference, leakage, prediction, readmission, treatments, weighting
from cohortspark.operators.cohort import COHORT_COLUMNS, build_cohort
from cohortspark.operators.cox import SingularDesignError
from cohortspark.plans.refresh import GROWING, KeptCohort
from tests.fixture_tables import fixture_tables


def incidence_likelihood(beta, x, time, event) -> float:
    """Patient by patient, as the model is written."""
    observed = {s: np.prod([1 - ((time == u) & (event == 0)).sum() / (time >= u).sum() for u in set(time) if u < s]) for s in set(time)}
    total = 0.0
    for i in np.flatnonzero(event == 1):
        t = time[i]
        weight = [1.0 if s >= t else observed[t] / observed[s] if e == 2 else 0.0 for s, e in zip(time, event)]
        total += x[i] @ beta - np.log(np.sum(weight * np.exp(x @ beta)))
    return total


def test_incidence_fit_maximises_the_likelihood(spark):
    pick = np.random.default_rng(5)
    x = np.column_stack((pick.integers(0, 2, 90), pick.integers(40, 80, 90))).astype(float)
    time, event = pick.integers(0, 25, 90), pick.integers(0, 3, 90)
    rows = [(int(t), int(e), *map(float, v)) for t, e, v in zip(time, event, x)]
    df = spark.createDataFrame(rows, "time INT, event INT, icu DOUBLE, age DOUBLE")
    fit = competing_risks.incidence_fit(df, ["icu", "age"])
    small = np.diag([1e-3, 1e-5])
    at = lambda *moves: incidence_likelihood(fit.coef + sum(moves, np.zeros(2)), x, time, event)
    for i, step in enumerate(small):
        assert (at(step) - at(-step)) / (2 * step[i]) == pytest.approx(0, abs=1e-4)
    curvature = [[-(at(a, b) - at(a, -b) - at(-a, b) + at(-a, -b)) / (4 * a.sum() * b.sum()) for b in small] for a in small]
    np.testing.assert_allclose(np.linalg.inv(curvature), fit.covariance, rtol=1e-2)
    with pytest.raises(SingularDesignError):
        competing_risks.incidence_fit(df.withColumn("same", F.lit(1)), ["icu", "same"])
    with pytest.raises(SingularDesignError):
        competing_risks.incidence_fit(df.where("event != 1"), ["icu", "age"])


def test_patients_without_event_leave_at_their_last_contact(spark):
    index = spark.createDataFrame([(p, dt.datetime(2020, 1, 1, 9)) for p in "abcd"], "patient_id STRING, hosp_discharge_datetime TIMESTAMP_NTZ")
    seen = spark.createDataFrame([("a", dt.date(2020, 1, 11)), ("a", dt.date(2020, 1, 11)), ("b", dt.date(2019, 1, 1)), ("c", None), ("d", dt.date(2020, 1, 2))], "patient_id STRING, last_seen_date DATE")
    rows = spark.createDataFrame([("a", 365, "none"), ("b", 365, "none"), ("c", 365, "none"), ("d", 40, "death")], "patient_id STRING, time INT, event STRING")
    found = readmission.censored_at_last_contact(rows, index, seen)
    assert {(r.patient_id, r.time) for r in found.collect()} == {("a", 10), ("b", 0), ("c", 365), ("d", 40)}


def test_therapy_counts_from_the_day_after_its_start(spark):
    """Admission on the 10th: a class from before, one started on day 5, one without a date and one after
    the end of follow-up; a patient without drugs stays whole."""
    followup = spark.createDataFrame([(p, 20, 1, dt.datetime(2020, 5, 10, 8)) for p in "ab"], "patient_id STRING, time INT, event INT, hosp_admission_datetime TIMESTAMP_NTZ")
    mentions = [("a", 20200509, "C07"), ("a", 20200515, "C03CA01"), ("a", 20200518, "C03CA01"), ("a", 20200231, "C09A"), ("a", 20200530, "C03DA")]
    drugs = leakage.drug_evidence(spark.createDataFrame(mentions, "patient_id STRING, ent_start BIGINT, code_atc STRING"))
    found = treatments.therapy_intervals(followup, drugs).select("patient_id", "start", "time", "event", "omt_score", "furosemide", "omt_furosemide")
    assert {tuple(r) for r in found.collect()} == {("a", None, 5, 0, 2, 0, 0), ("a", 5, 20, 1, 2, 1, 2), ("b", None, 20, 1, 0, 0, 0)}


def test_scan_equals_one_test_per_category(spark):
    pick = np.random.default_rng(9)
    followup = spark.createDataFrame([(i, int(pick.integers(0, 12)), int(pick.integers(0, 2))) for i in range(60)], "patient_id INT, time INT, event INT").cache()
    codes = [(i, code) for i in range(60) for code in ("I21", "i21.4", "E 11", "C5") if pick.random() < 0.4] + [(i, "Z99") for i in range(60)] + [(99, "A01")]
    found = {r.category: r for r in diagnosis_scan.diagnosis_survival_scan(followup, spark.createDataFrame(codes, "patient_id INT, concept_code STRING")).collect()}
    assert set(found) == {"I21", "E11", "Z99"}
    assert (found["Z99"].patients, found["Z99"].statistic, found["Z99"].p_value) == (60, 0.0, 1.0)
    assert found["Z99"].expected_deaths == pytest.approx(found["Z99"].deaths)
    for category, spellings in {"I21": ["I21", "i21.4"], "E11": ["E 11"]}.items():
        having = [i for i, code in codes if code in spellings]
        expected = inference.logrank(spark, followup.withColumn("having", F.col("patient_id").isin(having).cast("int")), "having").first()
        assert found[category].patients == len(set(having))
        assert found[category].statistic == pytest.approx(expected.statistic)
        assert found[category].p_value == pytest.approx(expected.p_value)
    ordered = sorted(r.p_value for r in found.values())
    for r in found.values():
        rank = lambda p: sum(q <= p for q in ordered)
        assert r.adjusted_p_value == pytest.approx(min(1.0, *[p * 3 / rank(p) for p in ordered if p >= r.p_value]))


def test_kept_cohort_equals_a_new_one(spark):
    """Later stays make one patient new and change another; the same delivery again changes nobody."""
    tables = fixture_tables(spark)
    late = {"stay": F.col("hosp_admission_datetime") >= "2017-01-15", "document_data": F.col("datetime") >= "2017-01-15", "traitement": F.col("patient_id") == "a"}
    first = {**tables, **{name: tables[name].where(~late[name]) for name in GROWING}, "patient": tables["patient"].withColumn("external_death_date", F.when(F.col("patient_id") != "h", F.col("external_death_date")))}
    second = {"patient": tables["patient"], **{name: tables[name].where(late[name]) for name in GROWING}}
    kept = KeptCohort(spark, first)
    before = {r.patient_id: r for r in kept.cohort().collect()}
    found = kept.refresh(second)
    whole = {tuple(r) for r in build_cohort(tables).select(COHORT_COLUMNS).collect()}
    assert {tuple(r) for r in found.drop("change").collect()} == whole == {tuple(r) for r in kept.cohort().collect()}
    changes = {r.patient_id: r.change for r in found.collect()}
    assert {p for p, change in changes.items() if change == "new"} == set(changes) - set(before) == set("bdfg")
    assert {p for p, change in changes.items() if change == "changed"} == {"a", "h"}
    assert {r.change for r in kept.refresh(second).collect()} == {"same"}


def test_predictions_are_tested_at_the_other_places(spark):
    pick = np.random.default_rng(4)
    rows = [(p, int(pick.random() < a / 100), int(a), int(pick.integers(0, 2))) for p, n in (("x", 60), ("y", 50), ("z", 4)) for a in pick.integers(20, 90, n)]
    data = spark.createDataFrame([r if r[0] != "z" else ("z", 0, *r[2:]) for r in rows], "centre STRING, event INT, age INT, sex INT")
    found = {r.centre: r for r in prediction.tested_elsewhere(data, "centre", "event", ["age", "sex"]).collect()}
    for centre, row in found.items():
        odds = weighting.logistic_fit(data.where(F.col("centre") != centre), "event", ["age", "sex"]).log_odds()
        own = data.where(F.col("centre") == centre).select("event", (1 / (1 + F.exp(-odds))).alias("p")).collect()
        pairs = [(d.p > s.p) + (d.p == s.p) / 2 for d in own if d.event for s in own if not s.event]
        assert (row.patients, row.deaths) == (len(own), sum(r.event for r in own))
        assert row.expected_deaths == pytest.approx(sum(r.p for r in own))
        assert row.brier == pytest.approx(np.mean([(r.event - r.p) ** 2 for r in own]))
        assert row.auc == (pytest.approx(np.mean(pairs)) if pairs else None)
    without = prediction.tested_elsewhere(data.where("centre != 'y'"), "centre", "event", ["age", "sex"]).collect()
    assert {r.centre: r.expected_deaths is None for r in without} == {"x": True, "z": False}
