"""Jobs on a few made-up patients, with expected values worked out by hand or by plain numpy."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from cohortspark.operators import cox, diagnoses, episodes, followup, inference, labs, readmission
from cohortspark.rules import DISEASES


def day(text: str) -> datetime:
    return datetime.fromisoformat(text)


def test_icu_episodes_join_touching_and_contained_stays(spark):
    times = [
        ("2020-01-01 00:00", "2020-01-03 00:00", 1),
        ("2020-01-01 06:00", "2020-01-01 12:00", 1),  # contained in the first
        ("2020-01-03 00:00", "2020-01-04 12:00", 1),  # touches the first, though not the one before
        ("2020-01-04 12:01", "2020-01-04 13:31", 1),  # one minute later: a new episode
        ("2020-01-04 13:00", "2020-01-09 00:00", 0),
        ("2020-01-08 00:00", "2020-01-07 00:00", 1),
    ]
    rows = [("p", 1, "c", day(a), day(b), icu) for a, b, icu in times] + [("p", 2, "c", day("2020-01-01"), None, 1)]
    stays = spark.createDataFrame(
        rows, "patient_id STRING, hosp_id BIGINT, centre STRING, unit_admission_datetime TIMESTAMP_NTZ, unit_discharge_datetime TIMESTAMP_NTZ, icu_stay INT"
    )
    found = episodes.icu_episodes(stays).orderBy("episode_start").collect()
    assert [(r.episode_start, r.episode_end, r.stays, r.hours) for r in found] == [
        (day("2020-01-01"), day("2020-01-04 12:00"), 3, 84.0),
        (day("2020-01-04 12:01"), day("2020-01-04 13:31"), 1, 1.5),
    ]


def test_first_lab_result(spark):
    index = spark.createDataFrame([("p", 1, "c")], "patient_id STRING, hosp_id BIGINT, centre STRING")
    early, late = day("2020-01-01"), day("2020-01-02")
    facts = [
        (1, "c", 5, "LOINC", "a", None, 9.0), (1, "c", 4, "loinc", "a", late, 2.0), (1, "c", 3, "Loinc", "a", early, 3.0),
        (1, "c", 2, "loinc", "a", early, 4.0), (1, "c", 2, "loinc", "a", early, 4.0), (1, "c", 1, "loinc", "a", early, float("nan")),
        (1, "c", 0, "loinc ", "a", early, 1.0), (1, "d", 0, "loinc", "a", early, 1.0), (1, "c", 0, "loinc", "b", early, None),
    ]
    data = spark.createDataFrame(
        [("p", *fact, "u") for fact in facts],
        "patient_id STRING, hosp_id BIGINT, centre STRING, document_data_id BIGINT, terminology_code STRING, concept_code STRING, datetime TIMESTAMP_NTZ, numeric_value DOUBLE, unit STRING",
    )
    assert [tuple(r) for r in labs.first_lab_results(index, data).collect()] == [("p", "a", 4.0, "u", early, 4)]


def test_missed_codes(spark):
    codes = spark.createDataFrame([("p", "I210"), ("p", "I21"), ("q", " i21"), ("q", "I210"), ("q", "c50.1"), ("q", "C98"), ("q", ".")], "patient_id STRING, concept_code STRING")
    listed = spark.createDataFrame([("ischemic_heart_disease", "I21")], "disease STRING, code STRING")
    flags = spark.createDataFrame([(p, *[int(p == "p" and d == "ischemic_heart_disease") for d in DISEASES]) for p in "pq"], ["patient_id", *DISEASES])
    found = {tuple(r) for r in diagnoses.missed_disease_codes(codes, listed, flags).collect()}
    assert found == {("ischemic_heart_disease", "I210", 2, 1), ("ischemic_heart_disease", " i21", 1, 1), ("active_cancer", "c50.1", 1, 1)}


def test_invalid_followups(spark):
    index = spark.createDataFrame([(p, day("2020-01-02 12:00")) for p in "abc"], "patient_id STRING, hosp_admission_datetime TIMESTAMP_NTZ")
    patients = [("a", date(2020, 1, 2)), ("a", date(2020, 1, 2)), ("b", date(2019, 12, 1))]
    table = spark.createDataFrame(
        [(p, None, None, None, death, None) for p, death in patients],
        "patient_id STRING, gender STRING, birth_date DATE, internal_death_date DATE, external_death_date DATE, last_seen_date DATE",
    )
    found = {(r.rule, r.patient_id): (r.problem, r.time) for r in followup.invalid_followups(index, table).collect()}
    assert found["calendar", "a"] == ("zero", 0) and found["calendar", "b"] == ("negative", -32)
    assert found["unbounded", "c"] == ("missing", None) and ("calendar", "c") not in found


def test_expected_counts(spark):
    rows = spark.createDataFrame([(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0)] * 2 + [(None, 1)], "g INT, event INT")
    found = {(r.group_value, r.event): (r.observed, r.expected) for r in inference.chi_square_expected(rows, ["g"]).collect()}
    assert found == {(0, 0): (6, 6.4), (0, 1): (2, 1.6), (1, 0): (2, 1.6), (1, 1): (0, 0.4)}


def test_readmission_incidence(spark):
    """Five patients: readmitted on day 10 (also the day of death), dead on day 10, readmitted on
    day 20, never, and dead on the day of discharge."""
    out = day("2020-01-01 12:00")
    kind = "patient_id STRING, hosp_id BIGINT, centre STRING, hosp_admission_datetime TIMESTAMP_NTZ, hosp_discharge_datetime TIMESTAMP_NTZ, icu_stay_flag TINYINT"
    index = spark.createDataFrame([(p, 1, "c", day("2019-12-30"), out, 0) for p in "abcde"], kind)
    more = spark.createDataFrame([("a", 1, "d", day("2020-01-11"), None, 0), ("c", 2, "c", day("2020-01-21"), None, 0), ("d", 2, "c", day("2020-01-01"), None, 0)], kind)
    deaths = spark.createDataFrame([("a", date(2020, 1, 11)), ("b", date(2020, 1, 11)), ("e", date(2020, 1, 1))], "patient_id STRING, death_date DATE")
    curve = readmission.cumulative_incidence(readmission.readmission_followup(index, index.unionByName(more), deaths)).orderBy("time").collect()
    assert [tuple(r)[1:5] for r in curve] == [(10, 4, 1, 1), (20, 2, 1, 0), (365, 1, 0, 0)]
    assert [r.readmission_incidence for r in curve] == pytest.approx([0.25, 0.5, 0.5])
    assert [r.death_incidence for r in curve] == pytest.approx([0.25, 0.25, 0.25])


def test_proportional_hazards_check(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack((rng.integers(0, 4, 60), rng.integers(0, 2, 60))).astype(float)
    time, event = rng.integers(1, 15, 60), rng.integers(0, 2, 60)
    rows = [(int(t), int(e), float(a), float(b)) for t, e, (a, b) in zip(time, event, x)]
    fit = cox.cox_fit(spark.createDataFrame(rows, "time INT, event INT, a DOUBLE, b DOUBLE"), ["a", "b"])
    weight, residuals, times = np.exp(x @ fit.coef), [], []
    for t in np.unique(time[event == 1]):
        dead, n = (time == t) & (event == 1), int(((time == t) & (event == 1)).sum())
        shares = [np.where(dead, 1 - j / n, 1.0) * weight * (time >= t) for j in range(n)]
        mean = np.mean([s @ x / s.sum() for s in shares], axis=0)
        residuals += list(x[dead] - mean)
        times += [t] * n
    assert np.sum(residuals, axis=0) == pytest.approx([0, 0], abs=1e-6)
    scaled, late = len(times) * np.array(residuals) @ fit.covariance, np.array(times) - np.mean(times)
    for k, row in enumerate(cox.proportional_hazards_test(spark, fit).collect()):
        assert row.deaths == len(times)
        assert row.correlation == pytest.approx(np.corrcoef(scaled[:, k], times)[0, 1])
        assert row.statistic == pytest.approx((late @ scaled[:, k]) ** 2 / (len(times) * fit.covariance[k, k] * (late @ late)))
