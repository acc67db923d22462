"""Values expected for the eight made-up patients, derived by hand from the study rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators import cohort as cohort_ops
from cohortspark.operators import describe, diagnoses, followup as fu, inference, scores, survival, treatments
from cohortspark.operators.cox import SingularDesignError, cox_fit
from cohortspark.operators.cohort import CohortParts
from tests.fixture_tables import fixture_tables

# patient: (index visit, icu, age, diseases, drugs, therapy score, charlson 1987, charlson 2011,
#           age points, hfrs, unbounded, last_seen, calendar) with follow-up as (time, event)
EXPECTED = {
    "a": (1, 0, 64, {"atrial_fibrillation"}, {"beta_blocker", "arb"}, 2, 0, 0, 2, 0.0, (23, 1), (23, 1), (24, 1)),
    "b": (1, 1, 72, {"chronic_kidney_disease", "diabetes"}, {"acei"}, 1, 4, 2, 3, 1.4, (697, 0), (365, 0), (365, 0)),
    "c": (0, 0, 55, set(), set(), 0, 0, 0, 1, 0.0, (100, 1), (100, 1), (100, 1)),
    "d": (1, 0, 46, {"ischemic_heart_disease", "heart_failure"}, {"beta_blocker", "acei", "anti_aldosterone", "furosemide"}, 3, 2, 2, 0, 0.0, (99, 0), (99, 0), (365, 0)),
    "e": (1, 0, 75, {"active_cancer"}, set(), 0, 2, 2, 3, 0.0, (99, 1), (99, 1), (100, 1)),
    "f": (1, 1, 70, {"stroke_history"}, {"furosemide"}, 0, 1, 0, 3, 0.0, (730, 1), (365, 0), (365, 0)),
    "g": (1, 0, 62, set(), set(), 0, 0, 0, 2, 0.0, (729, 0), (365, 0), (365, 0)),
    "h": (1, 0, 81, {"coronary_bypass"}, {"beta_blocker"}, 1, 0, 0, 4, 0.0, (199, 1), (199, 1), (200, 1)),
}


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def parts(tables):
    return CohortParts(tables)


@pytest.fixture(scope="module")
def cohort(parts):
    return parts.cohort.cache()


def by_patient(df):
    return {r["patient_id"]: r for r in df.collect()}


def test_row_counts(parts, tables):
    assert parts.hospitalisations.count() == 16
    assert parts.hospitalisations.where("inclusion_flag = 1").count() == 9
    assert parts.index.count() == 8
    assert parts.history.count() == 7
    assert diagnoses.diagnosis_facts(tables["document_data"]).distinct().count() == 9
    assert parts.history_dx.count() == 9
    assert diagnoses.hospitalisation_comorbidities(parts.history_dx, parts.code_rules).count() == 7
    assert parts.score_codes_input.count() == 8
    assert treatments.orphan_drug_records(tables["traitement"], tables["patient"]).count() == 0
    without = treatments.patients_without_drug_records(tables["patient"], tables["traitement"])
    assert sorted(r.patient_id for r in without.collect()) == ["c", "g"]


def test_cohort_rows(cohort):
    rows = by_patient(cohort)
    assert sorted(rows) == sorted(EXPECTED)
    assert cohort.columns == cohort_ops.COHORT_COLUMNS
    for pid, (hosp, icu, age, dis, drugs, omt, c87, _, _, hfrs, *_rest) in EXPECTED.items():
        r = rows[pid]
        assert r["hosp_id"] == hosp, pid
        assert r["icu_stay_flag"] == icu, pid
        assert r["age_at_admission"] == age, pid
        assert {d for d in rules.DISEASES if r[d] == 1} == dis, pid
        assert {d for d in rules.DRUGS if r[d] == 1} == drugs, pid
        assert r["omt_score"] == omt, pid
        assert r["charlson_score"] == c87, pid
        assert r["hfrs_score"] == pytest.approx(hfrs), pid


def test_charlson_weights(parts):
    rows = by_patient(parts.charlson)
    for pid, expected in EXPECTED.items():
        assert (rows[pid]["charlson_1987"], rows[pid]["charlson_2011"]) == (expected[6], expected[7]), pid
        assert rows[pid]["charlson_age_adjusted"] == expected[6] + expected[8], pid


@pytest.mark.parametrize("rule, position", [("unbounded", 10), ("last_seen", 11), ("calendar", 12)])
def test_followup_rules(cohort, tables, rule, position):
    rows = by_patient(fu.followup(cohort, tables["patient"], rule))
    assert {pid: (r["time"], r["event"]) for pid, r in rows.items()} == {pid: e[position] for pid, e in EXPECTED.items()}


@pytest.fixture(scope="module")
def calendar(cohort):
    return fu.followup(cohort, None, "calendar").cache()


def test_baseline_cells(cohort):
    table = {r["variable"]: r for r in describe.baseline_table(cohort).collect()}
    assert (table["Patients"]["whole"], table["Patients"]["non_icu"], table["Patients"]["icu"]) == ("8", "6", "2")
    age = table["age_at_admission"]
    assert (age["whole"], age["non_icu"], age["icu"]) == ("67.0 [62.0-72.0]", "63.0 [55.0-75.0]", "71.0 [70.0-72.0]")
    bb = table["beta_blocker"]
    assert (bb["whole"], bb["non_icu"], bb["icu"]) == ("3 (37.5%)", "3 (50.0%)", "0 (0.0%)")
    ordinals = [r["ordinal"] for r in describe.baseline_table(cohort).orderBy("ordinal").collect()]
    assert ordinals == list(range(1, 15))


def test_medication_summary(cohort):
    rows = {r["disease"]: r for r in describe.medication_by_comorbidity(cohort).collect()}
    ihd = rows["ischemic_heart_disease"]
    assert (ihd["patients"], ihd["pct_of_cohort"], ihd["pct_beta_blocker"], ihd["pct_acei"]) == (1, 12.5, 100.0, 100.0)
    assert (ihd["omt_min"], ihd["omt_max"]) == (3, 3)
    pm = rows["pacemaker"]
    assert (pm["patients"], pm["pct_beta_blocker"], pm["omt_min"], pm["omt_max"]) == (0, 0.0, None, None)


def test_subpopulations(cohort):
    share = {r["flag_set"]: r for r in describe.subpopulation_share(cohort).collect()}
    assert (share["cv"]["patients"], share["cv"]["pct"]) == (4, 50.0)
    assert (share["all"]["patients"], share["all"]["pct"]) == (6, 75.0)
    dist = describe.omt_score_distribution(cohort).collect()
    counts = {(r["flag_set"], r["omt_score"]): r["patients"] for r in dist}
    assert [counts[("cv", s)] for s in range(5)] == [1, 1, 1, 1, 0]
    assert [counts[("all", s)] for s in range(5)] == [2, 2, 1, 1, 0]


def test_life_table(calendar):
    rows = survival.life_table(calendar).orderBy("month").collect()
    assert [r["at_risk"] for r in rows] == [8, 7, 7, 7, 5, 5, 5, 4, 4, 4, 4, 4]
    assert [r["month"] for r in rows if r["observed"]] == [1, 4, 7]
    assert [(r["month"], r["censored"]) for r in rows if r["censored"]] == [(12, 4)]


def test_kaplan_meier_band(calendar):
    rows = survival.kaplan_meier_ci(calendar).orderBy("time").collect()
    expected = [
        (0, 8, 0, 0, 1.0, 1.0, 1.0),
        (24, 8, 1, 0, 0.875, 0.387, 0.981393),
        (100, 7, 2, 0, 0.625, 0.229333, 0.860698),
        (200, 5, 1, 0, 0.5, 0.152036, 0.774865),
        (365, 4, 0, 4, 0.5, 0.152036, 0.774865),
    ]
    assert len(rows) == len(expected)
    for r, e in zip(rows, expected):
        assert (r["time"], r["at_risk"], r["deaths"], r["censored"]) == e[:4]
        assert (r["survival"], r["lower"], r["upper"]) == pytest.approx(e[4:], abs=1e-6)


def test_logrank_and_chi_square(spark, calendar):
    lr = {r["grouping"]: r for r in inference.logrank_test(spark, calendar, ["icu_stay_flag", "cv_history"]).collect()}
    assert (lr["icu_stay_flag"]["statistic"], lr["icu_stay_flag"]["p_value"]) == pytest.approx((1.943483, 0.163291), abs=1e-6)
    assert (lr["cv_history"]["statistic"], lr["cv_history"]["p_value"]) == pytest.approx((0.002045, 0.963931), abs=1e-6)
    multi = inference.logrank(spark, calendar, "omt_score").first()
    assert (multi["statistic"], multi["dof"], multi["p_value"]) == pytest.approx((7.538293, 3, 0.056583), abs=1e-6)
    chi = {r["grouping"]: r for r in inference.chi_square_test(calendar, ["icu_stay_flag", "cv_history"]).collect()}
    icu = chi["icu_stay_flag"]
    assert (icu["statistic"], icu["statistic_uncorrected"], icu["dof"], icu["p_value"]) == pytest.approx((0.666667, 2.666667, 1, 0.414216), abs=1e-6)
    cv = chi["cv_history"]
    assert (cv["statistic"], cv["statistic_uncorrected"], cv["dof"], cv["p_value"]) == pytest.approx((0.0, 0.0, 1, 1.0), abs=1e-6)


def test_cox_singular_design_raises(cohort):
    rows = fu.followup(cohort, None, "calendar").join(cohort.select("patient_id", "furosemide"), "patient_id")
    rows = rows.withColumn("omt_furosemide", F.col("omt_score") * F.col("furosemide"))
    with pytest.raises(SingularDesignError):
        cox_fit(rows, ["omt_score", "furosemide", "omt_furosemide"])


def test_score_tables_repeat_safely(parts, tables):
    doubled = {**tables, "score_codes": tables["score_codes"].unionByName(tables["score_codes"])}
    again = CohortParts(doubled)
    assert by_patient(again.charlson.select("patient_id", "charlson_1987")) == by_patient(parts.charlson.select("patient_id", "charlson_1987"))
    codes = scores.score_input_codes(parts.history_dx, parts.ages)
    assert codes.count() == 8


def test_results_ignore_session_time_zone(spark, tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = {}
    try:
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            cohort = CohortParts(tables).cohort
            follow = {rule: sorted((r.patient_id, r.time, r.event) for r in fu.followup(cohort, tables["patient"], rule).collect()) for rule in fu.RULES}
            ages = sorted((r.patient_id, r.age_at_admission) for r in cohort.collect())
            rows[zone] = (follow, ages)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows["UTC"] == rows["Pacific/Kiritimati"] == rows["America/Los_Angeles"]


def test_icu_study_outputs_are_saved(spark, calendar, tmp_path):
    from cohortspark.plans import studies

    report = studies.icu_study(spark, calendar)
    assert set(report.outputs) == {"risk_table", "life_table", "outcome_table", "outcome_crosstab", "chi_square_test", "logrank_test"}
    folder = report.save(spark, str(tmp_path))
    saved = {name: spark.read.parquet(f"{folder}/{name}") for name in report.outputs}
    assert saved["logrank_test"].first()["statistic"] == pytest.approx(1.943483, abs=1e-6)
    assert [r["at_risk"] for r in saved["life_table"].orderBy("month").collect()] == [8, 7, 7, 7, 5, 5, 5, 4, 4, 4, 4, 4]
    outcomes = {r["group_value"]: (r["events"], r["censored"]) for r in saved["outcome_table"].collect()}
    assert outcomes == {"0": (4, 2), "1": (0, 2), "total": (4, 4)}
    curves = {(r["group_value"], r["time"]): r["survival"] for r in report.curves.collect()}
    assert curves[("all", 200)] == pytest.approx(0.5)
    assert {g for g, _ in curves} == {"all", "0", "1"}


def test_omt_study_runs_multigroup_test(spark, calendar):
    from cohortspark.plans import studies

    report = studies.omt_study(spark, calendar, "study_omt")
    multi = report.outputs["multigroup_logrank"].first()
    assert (multi["statistic"], multi["dof"]) == pytest.approx((7.538293, 3), abs=1e-6)
    ticks = sorted({r["tick"] for r in report.outputs["risk_table"].collect()})
    assert ticks == [0, 50, 100, 150, 200, 250, 300, 350, 365]


def test_baseline_keeps_variables_without_values(cohort):
    """An empty cohort, and a variable that is null for everyone, still have all their rows."""
    for rows in (cohort.limit(0), cohort.withColumn("hfrs_score", F.lit(None).cast("double"))):
        table = describe.baseline_table(rows).orderBy("ordinal").collect()
        assert [r["ordinal"] for r in table] == list(range(1, 15))
        assert {r["variable"]: r["whole"] for r in table}["hfrs_score"] is None


def test_day_counts_ignore_clock_changes(spark):
    """Sao Paulo put its clocks forward between these dates."""
    from cohortspark.functions.dates import days_elapsed

    times = spark.sql("SELECT TIMESTAMP_NTZ'2018-10-04 00:30:00' AS a, TIMESTAMP_NTZ'2018-11-04 00:00:00' AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert times.select(days_elapsed("a", "b"), days_elapsed("b", "a")).first()[:] == (30, -30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
