"""Log-rank and Cox on the leukaemia remission times of Freireich et al. (Blood, 1963).

Weeks of remission, '+' censored: 6-MP arm (x = 0) and placebo arm (x = 1).
"""

from __future__ import annotations

import math

import pytest

from cohortspark.operators import inference, survival
from cohortspark.operators.cox import cox_fit, cox_model_fit, cox_summary

DRUG = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
PLACEBO = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"


def remission_rows(spark, shuffle: bool = False):
    rows = []
    for x, text in ((0, DRUG), (1, PLACEBO)):
        for i, item in enumerate(text.split()):
            censored = item.endswith("+")
            rows.append((f"{x}-{i}", int(item.rstrip("+")), 0 if censored else 1, x))
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, "patient_id STRING, time INT, event TINYINT, x INT")


def test_logrank(spark):
    result = inference.logrank(spark, remission_rows(spark), "x").first()
    assert result["statistic"] == pytest.approx(16.792941, abs=1e-5)
    assert result["p_value"] == pytest.approx(4.1688e-05, rel=1e-3)
    assert result["dof"] == 1


def test_multigroup_with_two_groups_equals_two_group_test(spark):
    rows = remission_rows(spark)
    two = inference.logrank_test(spark, rows, ["x"]).first()
    multi = inference.logrank(spark, rows, "x").first()
    assert two["statistic"] == pytest.approx(multi["statistic"], abs=1e-12)


def test_cox_efron(spark):
    fit = cox_fit(remission_rows(spark), ["x"])
    assert fit.coef[0] == pytest.approx(1.572125, abs=1e-5)
    assert fit.log_likelihood == pytest.approx(-85.008425, abs=1e-5)
    summary = cox_summary(spark, fit).first()
    assert summary["se"] == pytest.approx(0.412397, abs=1e-5)
    assert summary["hazard_ratio"] == pytest.approx(math.exp(1.572125), rel=1e-5)
    assert summary["p_value"] == pytest.approx(1.37e-4, rel=0.05)
    model = cox_model_fit(spark, fit).first()
    assert (model["rows"], model["events"]) == (42, 30)
    assert model["aic"] == pytest.approx(2 * 85.008425 + 2, abs=1e-4)
    assert 0.5 < model["concordance"] < 1.0


def test_cox_ignores_row_order_and_partitioning(spark):
    a = cox_fit(remission_rows(spark), ["x"]).coef[0]
    b = cox_fit(remission_rows(spark, shuffle=True).repartition(7), ["x"]).coef[0]
    assert a == pytest.approx(b, abs=1e-10)


def test_cox_concordance_matches_pair_count(spark):
    rows = remission_rows(spark)
    fit = cox_fit(rows, ["x"])
    data = [(r["time"], r["event"], r["x"]) for r in rows.collect()]
    eta = {0: 0.0, 1: fit.coef[0]}
    comparable = concordant = 0.0
    for ti, ei, xi in data:
        for tj, _, xj in data:
            if ei == 1 and ti < tj:
                comparable += 1
                if eta[xi] > eta[xj]:
                    concordant += 1
                elif eta[xi] == eta[xj]:
                    concordant += 0.5
    model = cox_model_fit(spark, fit).first()
    assert model["concordance"] == pytest.approx(concordant / comparable, abs=1e-12)


def test_curve_reaches_zero_when_everyone_dies(spark):
    rows = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (2, 1, 0)], "time INT, event TINYINT, g INT")
    curve = survival.kaplan_meier(rows, "g").orderBy("time").collect()
    assert [r["survival"] for r in curve] == [pytest.approx(2 / 3), 0.0]


def test_curve_without_deaths_stays_at_one(spark):
    rows = spark.createDataFrame([(5, 0, 1), (9, 0, 1)], "time INT, event TINYINT, g INT")
    band = survival.kaplan_meier_ci(rows, "g").orderBy("time").collect()
    assert [(r["time"], r["survival"], r["lower"], r["upper"]) for r in band] == [(0, 1.0, 1.0, 1.0), (5, 1.0, 1.0, 1.0), (9, 1.0, 1.0, 1.0)]


def test_concordance_over_many_partitions_matches_brute_force(spark):
    import random

    from cohortspark.operators.cox import concordance

    rng = random.Random(7)
    rows = []
    for i in range(300):
        x = rng.choice([0.0, 0.5, 1.0, rng.random()])
        rows.append((f"p{i}", rng.randint(0, 40), rng.randint(0, 1), x))
    df = spark.createDataFrame(rows, "patient_id STRING, time INT, event TINYINT, x DOUBLE")
    fit = cox_fit(df, ["x"])
    eta = {x: fit.coef[0] * (x - fit.means[0]) for _, _, _, x in rows}
    comparable = concordant = 0.0
    for _, ti, ei, xi in rows:
        for _, tj, _, xj in rows:
            if ei == 1 and ti < tj:
                comparable += 1
                if eta[xi] > eta[xj]:
                    concordant += 1
                elif eta[xi] == eta[xj]:
                    concordant += 0.5
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert concordance(fit) == pytest.approx(concordant / comparable, abs=1e-12)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert concordance(fit) == pytest.approx(concordant / comparable, abs=1e-12)
