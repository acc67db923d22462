"""Weighting, matching, bootstrap intervals, changing covariates and the leakage audit, against plain
Python on patients made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import bootstrap, cox, leakage, matching, readmission, resampling, weighting
from cohortspark.operators.cox import ConvergenceError, SingularDesignError
from cohortspark.plans import jobs

TERMS = ["age", "sex"]


@pytest.fixture(scope="module")
def patients(spark):
    pick = random.Random(3)
    rows = []
    for i in range(300):
        age, sex = pick.randint(30, 90), pick.randint(0, 1)
        icu = int(pick.random() < 1 / (1 + np.exp(1 - (age - 60) / 25 - sex / 2)))
        rows.append((f"p{i:03}", icu, age, sex, pick.choice([0, 5, 5, 40, 200, 365]), int(pick.random() < 0.3)))
    return spark.createDataFrame(rows, "patient_id STRING, icu INT, age INT, sex INT, time INT, event INT").cache()


def test_weights_and_weighted_survival(spark, patients):
    fit = weighting.logistic_fit(patients, "icu", TERMS)
    weighted = weighting.with_weights(patients, "icu", fit)
    data = weighted.toPandas()
    x, y, slopes = np.column_stack([np.ones(300), data["age"] / 50, data["sex"]]), data["icu"].to_numpy(), np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ slopes))
        slopes += np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x, x.T @ (y - chance))
    expected = np.where(y == 1, 1 / chance, 1 / (1 - chance))
    np.testing.assert_allclose(data["weight"], expected, rtol=1e-8)
    for row in weighting.weighted_survival(weighted, "icu").collect():
        group, weight, survival = data[y == row["icu"]], expected[y == row["icu"]], 1.0
        for time in sorted(set(group["time"][group["event"] == 1])):
            survival *= 1 - weight[(group["time"] == time) & (group["event"] == 1)].sum() / weight[group["time"] >= time].sum()
        assert row["weighted_survival_365"] == pytest.approx(survival)
        assert row["effective_patients"] == pytest.approx(weight.sum() ** 2 / (weight**2).sum())
    for row in weighting.balance_table(spark, weighted, "icu", TERMS).collect():
        assert abs(row["difference_after"]) < 0.1 < abs(row["difference_before"])


def test_groups_that_no_model_fits_are_refused(patients):
    with pytest.raises(SingularDesignError):
        weighting.logistic_fit(patients.where("icu = 1"), "icu", TERMS)
    with pytest.raises(SingularDesignError):
        weighting.logistic_fit(patients.withColumn("twice", 2 * F.col("age") - 1), "icu", ["age", "twice"])
    with pytest.raises(ConvergenceError):
        weighting.logistic_fit(patients.withColumn("icu", (F.col("age") > 60).cast("int")), "icu", ["age"])


def test_pairs_are_the_nearest_ones_first(spark):
    pick = random.Random(8)
    for spread in (5, 40, 400):
        rows = [(i, pick.randint(0, 1), pick.randint(0, spread) / 100) for i in range(80)]
        open_rows, expected = dict((i, (g, round(s * matching.SCORE_STEPS))) for i, g, s in rows), set()
        order = sorted(
            (abs(a - b), a, b, i, j) for i, (g, a) in open_rows.items() if g == 1 for j, (h, b) in open_rows.items() if h == 0
        )
        for distance, _, _, i, j in order:
            if distance <= 0.1 * matching.SCORE_STEPS and i in open_rows and j in open_rows:
                expected.add((i, j))
                del open_rows[i], open_rows[j]
        found = matching.matched_pairs(spark.createDataFrame(rows, "patient_id INT, icu INT, score DOUBLE"), "icu", "score", 0.1)
        assert {(row["patient_id"], row["control"]) for row in found.collect()} == expected


def test_no_closer_pair_is_left_out(spark, tables_medium):
    """For every allowed pair not chosen, one of the two has a partner about as near, or nearer."""
    rows = {r["patient_id"]: r for r in jobs._matched(spark, tables_medium, jobs.FINE_STEPS)[0].collect()}
    found = jobs.icu_matched_pairs(spark, tables_medium).collect()
    away = {p: r["difference"] for r in found for p in (r["icu_patient_id"], r["other_patient_id"])}
    assert found and len(away) == 2 * len(found)
    widest = 0.2 * np.std([r["score"] for r in rows.values()], ddof=1)
    for r in found:
        icu, other = rows[r["icu_patient_id"]], rows[r["other_patient_id"]]
        assert (icu["icu_stay_flag"], other["icu_stay_flag"], icu["weight"], other["weight"]) == (1, 0, 1, 1)
        assert r["difference"] == pytest.approx(abs(icu["score"] - other["score"])) and r["difference"] <= widest + 1e-6
        assert (r["icu_time"], r["icu_death"], r["other_time"], r["other_death"]) == (icu["time"], icu["event"], other["time"], other["event"])
    for p, one in rows.items():
        for q, other in rows.items():
            apart = abs(one["score"] - other["score"])
            if one["icu_stay_flag"] == 1 and other["icu_stay_flag"] == 0 and apart <= widest - 1e-6:
                assert min(away.get(p, np.inf), away.get(q, np.inf)) <= apart + 1e-6


def test_intervals_do_not_depend_on_partitions(patients):
    one = {tuple(row) for row in bootstrap.survival_intervals(patients, "icu").collect()}
    assert one == {tuple(row) for row in bootstrap.survival_intervals(patients.repartition(7), "icu").collect()}
    for _, _, survival, lower, upper in one:
        assert lower < survival < upper and upper - lower < 0.4
    numbered = patients.select("patient_id", F.explode(F.sequence(F.lit(1), F.lit(200))).alias("replicate"))
    counts = numbered.select(bootstrap.poisson_count(F.col("patient_id"), F.col("replicate")).alias("n"))
    mean, variance = counts.agg(F.avg("n"), F.var_pop("n")).first()
    assert mean == pytest.approx(1, abs=0.02) and variance == pytest.approx(1, abs=0.03)


def test_interval_of_a_weighted_difference(spark, patients):
    """Every resample fitted and weighted on its own by plain numpy, with the same draws."""
    fit = weighting.logistic_fit(patients, "icu", TERMS)
    found = resampling.weighted_difference(patients, "icu", fit, resamples=40).first()
    drawn = patients.withColumn("r", F.explode(F.sequence(F.lit(1), F.lit(40)))).withColumn("n", bootstrap.poisson_count(F.col("patient_id"), F.col("r"))).toPandas()
    differences = []
    for _, data in drawn.groupby("r"):
        x, y, n, slopes = np.column_stack([np.ones(300), data["age"] / 50, data["sex"]]), data["icu"].to_numpy(), data["n"].to_numpy(), np.zeros(3)
        for _ in range(30):
            chance = 1 / (1 + np.exp(-x @ slopes))
            slopes += np.linalg.solve((x * (n * chance * (1 - chance))[:, None]).T @ x, x.T @ (n * (y - chance)))
        data["weight"] = n / np.where(y == 1, chance, 1 - chance)
        ends = []
        for icu in (1, 0):
            group = data[data["icu"] == icu]
            left = [1 - group[(group["time"] == t) & (group["event"] == 1)]["weight"].sum() / group[group["time"] >= t]["weight"].sum() for t in set(group["time"][group["n"] > 0])]
            ends.append(np.prod(left))
        differences.append(ends[0] - ends[1])
    assert found["resamples"] == 40
    expected = [np.std(differences, ddof=1), *np.percentile(differences, [2.5, 97.5])]
    assert list(found)[:3] == pytest.approx(expected, rel=1e-6)


def test_resamples_without_a_model_are_left_out(spark):
    """One of four patients is in intensive care: resamples without them, or without all of the others who
    share their trait, have no model."""
    rows = [("a", 1, 1, 10, 1), ("b", 0, 1, 20, 0), ("c", 0, 0, 30, 1), ("d", 1, 0, 30, 0), ("e", 0, 1, 365, 0)]
    few = spark.createDataFrame(rows, "patient_id STRING, icu INT, sex INT, time INT, event INT")
    found = resampling.weighted_difference(few, "icu", weighting.logistic_fit(few, "icu", ["sex"]), resamples=60).first()
    counts = few.withColumn("r", F.explode(F.sequence(F.lit(1), F.lit(60)))).withColumn("n", bootstrap.poisson_count(F.col("patient_id"), F.col("r"))).where("n > 0")
    cells = counts.groupBy("r").agg(F.count_distinct("icu", "sex").alias("cells")).where("cells = 4")
    assert 0 < found["resamples"] == cells.count() < 60


def test_cut_intervals_give_the_fit_of_whole_ones(patients):
    """Nothing changes at the cut, so neither does the fit; a covariate that changes does count."""
    whole = cox.cox_fit(patients, TERMS)
    part = F.array(
        F.struct(F.lit(None).cast("int").alias("start"), F.least("time", F.lit(20)).alias("until"), F.when(F.col("time") <= 20, F.col("event")).otherwise(0).alias("died")),
        F.struct(F.lit(20).alias("start"), F.col("time").alias("until"), F.col("event").alias("died")),
    )
    cut = patients.select(*TERMS, F.inline(part)).where("start IS NULL OR until > 20")
    fit = cox.cox_fit(cut, TERMS, duration="until", event="died", start="start")
    np.testing.assert_allclose(fit.coef, whole.coef, rtol=1e-6)
    np.testing.assert_allclose(fit.covariance, whole.covariance, rtol=1e-6)
    assert fit.log_likelihood == pytest.approx(whole.log_likelihood)


def test_follow_up_is_cut_at_the_readmission(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    kind = "patient_id STRING, hosp_id INT, centre STRING, hosp_admission_datetime TIMESTAMP_NTZ, hosp_discharge_datetime TIMESTAMP_NTZ, icu_stay_flag INT"
    index = [(p, 1, "c", day(0), day(2), 0) for p in "abcd"]
    later = [("a", 2, "c", day(12), day(13), 0), ("b", 2, "c", day(500), day(501), 0), ("d", 2, "c", day(7), day(9), 0)]
    deaths = spark.createDataFrame([("a", day(32).date()), ("c", day(900).date()), ("d", day(7).date())], "patient_id STRING, death_date DATE")
    found = readmission.readmission_intervals(spark.createDataFrame(index, kind), spark.createDataFrame(index + later, kind), deaths)
    assert {tuple(row) for row in found.drop("icu_stay_flag").collect()} == {
        ("a", None, 10, 0, 0), ("a", 10, 30, 1, 1), ("b", None, 365, 0, 0), ("c", None, 365, 0, 0), ("d", None, 5, 1, 0),
    }


def test_each_flagged_patient_is_dated_once(spark):
    """Drug mentions before, on and after the index day, without a real date, and of a patient without
    an index date."""
    index = [(p, dt.datetime(2020, 5, 10, 8)) for p in "abcde"] + [("f", None)]
    mentions = [("a", 20200510), ("a", 20200509), ("b", 20200510), ("c", 20200231), ("c", 20210101), ("d", None), ("d", 20190101), ("f", 20190101), ("x", 1)]
    drugs = leakage.drug_evidence(spark.createDataFrame([(p, n, "c07ab") for p, n in mentions], "patient_id STRING, ent_start BIGINT, code_atc STRING"))
    stays = spark.createDataFrame(
        [(p, h, "c", d) for p, h, d in [("a", 1, dt.datetime(2020, 6, 1)), ("b", 1, dt.datetime(2020, 5, 9, 23)), ("e", 1, None)]],
        "patient_id STRING, hosp_id INT, centre STRING, hosp_admission_datetime TIMESTAMP_NTZ",
    )
    facts = spark.createDataFrame([(p, 1, "c", "cim10", "I50") for p in "abe"], "patient_id STRING, hosp_id INT, centre STRING, terminology_code STRING, concept_code STRING")
    codes = spark.createDataFrame([("heart_failure", "I50")], "disease STRING, code STRING")
    table = leakage.leakage_audit(spark.createDataFrame(index, "patient_id STRING, hosp_admission_datetime TIMESTAMP_NTZ"), leakage.disease_evidence(stays, facts, codes), drugs)
    found = {row["flag"]: tuple(row)[1:] for row in table.collect()}
    assert len(found) == 18
    assert found["beta_blocker"] == (5, 2, 2, 1)
    assert found["heart_failure"] == (3, 1, 1, 1)
    assert found["diabetes"] == (0, 0, 0, 0)
